"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id that it reaches.

    ``links`` has columns ``a`` and ``b``. Large-star and small-star steps in
    turn hang each id's neighbours on the smallest one, until every component
    is a star around its smallest id; that takes about the logarithm of the
    longest path. Each step only takes minima and joins, so an id with very many
    links never gathers them in one task. Returns ``id``, ``component``; the
    smallest id of each component and ids without links are absent.
    """
    forest = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "component-links")
    seen = None
    while True:
        ways = forest.union(forest.select("low", "high")).toDF("at", "to")
        nearest = ways.groupBy("at").agg(F.min("to").alias("root")).withColumn("root", F.least("at", "root"))
        large = ways.where("to > at").join(nearest, "at").select(F.col("to").alias("high"), F.col("root").alias("low")).distinct()
        large = stored(large, "component-links")
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(lowest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        forest = stored(small.union(lowest).distinct(), "component-links")
        state = forest.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return forest.select(F.col("high").alias("id"), F.col("low").alias("component"))
        seen = state
