"""Document fingerprints: Merkle trees over sections and paragraphs, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text_features import let
from quayside.sources.tables import table_path

#: Leaves of the tree: a paragraph is cut after a blank that follows a common last letter of a word, after a mark of
#: punctuation, and after 64 characters without either. Cuts depend on the text around them alone, not on their place.
LEAF = r"[^\n]{0,62}?(?:[eosаио][ \t]|[.,;:!?。、，])|[^\n]{1,64}"


def leaves_of(text: str | Column) -> Column:
    """32-bit hashes of the distinct pieces that :data:`LEAF` cuts a text's paragraphs into."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(LEAF), F.lit(0)), lambda leaf: F.hash(leaf)))


def merkle_tree(text: str | Column) -> Column:
    """The tree of a text (null: empty): ``root``, ``sections`` with ``digest`` and ``paragraphs``, and ``leaves``.

    Paragraphs are lines, sections are separated by empty lines. A paragraph's
    digest is the SHA-256 of its text, every other digest that of the digests
    below it. The cuts lose no character, so roots are equal exactly when texts are.
    ``leaves`` are those of :func:`leaves_of`.
    """
    text = F.coalesce(text, F.lit(""))
    sections = F.split(text, r"(?<=\n)(?=\n)")
    paragraphs = F.transform(sections, lambda section: F.transform(F.split(section, "\n"), lambda line: F.sha2(line, 256)))
    nodes = F.transform(paragraphs, lambda digests: F.struct(
        F.sha2(F.array_join(digests, ""), 256).alias("digest"), digests.alias("paragraphs")))
    return let(nodes, lambda found: F.struct(
        F.sha2(F.array_join(F.transform(found, lambda node: node["digest"]), ""), 256).alias("root"),
        found.alias("sections"), leaves_of(text).alias("leaves")))


def changed_paragraphs(old: str | Column, new: str | Column) -> Column:
    """Where two trees differ: an array of ``section`` and ``paragraph`` numbers (from 0) of the longer layout.

    Compares digests from the top: equal roots and equal sections are not looked into.
    """
    old, new = (F.col(x) if isinstance(x, str) else x for x in (old, new))

    def in_section(number: Column) -> Column:
        a, b = F.get(old["sections"], number), F.get(new["sections"], number)
        last = F.greatest(F.coalesce(F.size(a["paragraphs"]), F.lit(0)), F.coalesce(F.size(b["paragraphs"]), F.lit(0))) - 1
        differing = F.filter(F.sequence(F.lit(0), last), lambda i: ~F.get(a["paragraphs"], i).eqNullSafe(F.get(b["paragraphs"], i)))
        return F.when(a["digest"].eqNullSafe(b["digest"]), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
            F.transform(differing, lambda i: F.struct(number.alias("section"), i.alias("paragraph"))))

    last = F.greatest(F.size(old["sections"]), F.size(new["sections"])) - 1
    return F.when(old["root"] == new["root"], F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
        F.flatten(F.transform(F.sequence(F.lit(0), last), in_section)))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of ``leaves`` that two trees have in common, from 0 to 1 (Dice coefficient); 1 if both have none."""
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))


def next_documents(ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``: the next lower id, or the highest one after the lowest.

    Ids are cut into ranges; each range is ordered on its own, and one row per
    range carries the order over its edge.
    """
    ranged = stored(
        ids.repartitionByRange(F.desc("doc_id")).withColumn("range", F.spark_partition_id()), "id-ranges")
    in_range = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    by_range = Window.orderBy("range")
    heads = ranged.groupBy("range").agg(F.max("doc_id").alias("head"))
    top = F.first("head").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    edges = heads.select("range", F.coalesce(F.lead("head").over(by_range), top).alias("over_edge"))
    return ranged.withColumn("within", F.lead("doc_id").over(in_range)).join(edges, "range").select(
        "doc_id", F.coalesce("within", "over_edge").alias("next_id"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and again after an edit made from the next document.

    The edit replaces the last third of the characters (rounded down) by as many
    first ones of the next document's text, or by all it has; documents follow
    each other by descending ``doc_id``, the first after the last. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the text to its edit
    (``near_edited``) and to the next document (``near_next``).

    A null text counts as empty. Rows that repeat an id have the same next
    document; if the next id itself is repeated, one of its texts stands for it.
    Rows without an id have no next document: nothing replaces what the edit
    removes, and ``near_next`` is null.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lengths = texts.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.length("text")).alias("longest"))
    lengths = stored(lengths, "document-lengths")
    order = next_documents(lengths.select("doc_id")).join(lengths, "doc_id").select(
        F.col("doc_id").alias("of"), "next_id", F.expr("longest div 3").cast("int").alias("wanted"))
    following = texts.join(order, F.col("doc_id") == F.col("next_id")).select(
        "of", F.substring("text", F.lit(1), F.col("wanted")).alias("patch"), leaves_of("text").alias("next_leaves")).dropDuplicates(["of"])
    # An inner join reads the same shuffled texts as the one above; every id has a next one.
    paired = texts.join(following, F.col("doc_id") == F.col("of")).drop("of")
    alone = texts.where("doc_id IS NULL").select("*", F.lit("").alias("patch"), F.lit(None).cast("array<int>").alias("next_leaves"))
    removed = F.expr("length(text) div 3").cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - removed), F.substring("patch", F.lit(1), removed))
    both = paired.union(alone).withColumn("edited", edited).withColumns(
        {"tree": merkle_tree("text"), "edited_tree": merkle_tree("edited")})
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.col("tree.root").alias("fingerprint"), F.col("edited_tree.root").alias("edited_fingerprint"),
        likeness("tree.leaves", "edited_tree.leaves").alias("near_edited"), likeness("tree.leaves", "next_leaves").alias("near_next"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table before and after an edit of every text."""
    return fingerprint_edits(spark.read.parquet(table_path(base_dir, "documents")))
