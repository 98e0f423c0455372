"""URL filters: rules for hosts and paths first, a small learned model for all other addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import table_path

#: Rules for the web pages: ``host/path`` and verdict. A rule covers its host and all subdomains.
PAGE_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]

#: Invented addresses of sites that a text corpus leaves out: gambling, pills, adult pages, spam, trackers, piracy.
BLOCKED_EXAMPLES = """
casino-royal.test/play best-casino.test/bonus online-casino.test/slots lucky-casino.test/en mega-slots.test/spin
poker-win.test/table win-big.test/jackpot sports-bets.test/odds bets-online.test/live free-bet.test/offer
cheap-meds.test/order buy-pills.test/shop pills-direct.test/en discount-pills.test/de pharma-cheap.test/rx
adult-video.test/watch xxx-adult.test/cams adult-dating.test/join hot-adult.test/pics porn-tube.test/free
spam-links.test/index link-farm.test/page seo-farm.test/en spam-blog.test/post content-farm.test/a
ads-server.test/click track-ads.test/pixel ad-tracker.test/t popup-ads.test/show click-track.test/r
free-movies.test/download crack-keygen.test/get torrent-free.test/file quick-loans.test/apply payday-loan.test/cash
""".split()

#: Invented addresses of ordinary sites.
ALLOWED_EXAMPLES = """
city-library.test/catalogue university.test/en/research daily-news.test/world weather-report.test/today museum.test/exhibits
health-advice.test/sleep garden-notes.test/roses cooking-blog.test/soup history-society.test/letters science-journal.test/articles
open-maps.test/north school-board.test/minutes river-trust.test/fish local-council.test/planning travel-diary.test/lisbon
books-review.test/novels music-school.test/violin chess-club.test/games astronomy.test/stars parliament.test/debates
german-lessons.test/de/verbs french-lessons.test/fr/nouns spanish-lessons.test/es/verbs code-manual.test/install wiki-notes.test/en/owls
farming-guide.test/wheat bird-watch.test/herons photo-archive.test/1920 theatre.test/season football-club.test/results
""".split()


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for a null and without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as ``rule`` and ``verdict``; null if none does."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda x: len(x[0])):
        site, slash, start = rule.partition("/")
        same_site = (F.col(host) == site) | F.endswith(host, F.lit(f".{site}"))
        fits = F.when(same_site & F.startswith(path, F.lit(slash + start)), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _runs(text: Column, n: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))), lambda i: F.substring(text, i, F.lit(n)))


def _with_features(addresses: DataFrame, buckets: int) -> DataFrame:
    """Hashed counts of the runs of three to five characters in ``host`` and ``path``, as a vector ``features``."""
    site = F.concat(F.lit("^"), "host", F.regexp_replace("path", r"[0-9]+", "0"), F.lit("$"))
    runs = F.concat(*(_runs(F.col("site"), n) for n in (3, 4, 5)))
    hashed = HashingTF(numFeatures=buckets, inputCol="runs", outputCol="features")
    return hashed.transform(addresses.withColumn("site", site).withColumn("runs", runs))


def train(labelled: DataFrame, buckets: int = 1 << 14, penalty: float = 0.002, allowed_weight: float = 3) -> LogisticRegressionModel:
    """Logistic regression from a small table of ``host``, ``path`` and ``label`` (1: block).

    Allowed addresses weigh more, as they are far more common on the web than in
    the table; an address of unknown character runs is then allowed.
    """
    weighted = _with_features(labelled, buckets).withColumn("weight", F.when(F.col("label") == 1, 1.0).otherwise(float(allowed_weight)))
    return LogisticRegression(regParam=penalty, labelCol="label", weightCol="weight").fit(weighted)


def example_addresses(spark: SparkSession) -> DataFrame:
    """The labelled addresses of this module."""
    rows = [(*x.split("/", 1), 1.0) for x in BLOCKED_EXAMPLES] + [(*x.split("/", 1), 0.0) for x in ALLOWED_EXAMPLES]
    return spark.createDataFrame([(host, f"/{path}", label) for host, path, label in rows], "host string, path string, label double")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: LogisticRegressionModel) -> DataFrame:
    """Judge every ``url``: by the longest rule that fits, else by the model.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one),
    ``verdict`` (``allow`` or ``block``) and ``block_score``, the model's
    probability for ``block``. Null and malformed addresses have an empty host
    and path and get the model's verdict on these.
    """
    host, path = host_and_path("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("match", matching_rule("host", "path", rules))
    scored = model.transform(_with_features(judged, model.numFeatures)).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", learned).alias("verdict"), "block_score")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts for every address of the whole ``pages`` table."""
    return filter_urls(spark.read.parquet(table_path(base_dir, "pages")), PAGE_RULES, train(example_addresses(spark)))
