"""Connected components of links between rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node that it reaches) for ``links`` (a, b).

    Every round first hangs each node's larger neighbours on its smallest one and
    then does the same with its smaller neighbours, until all that is left are
    stars.  Components' smallest nodes themselves are not listed.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        lowest = both.groupBy(F.col("node").alias("_node")).agg(F.min("other").alias("_low"))
        large = (both.join(lowest, F.col("node") == F.col("_node")).where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "_low").alias("root")))
        lowest = large.groupBy(F.col("node").alias("_node")).agg(F.min("root").alias("_low"))
        small = large.join(lowest, F.col("node") == F.col("_node")).select(
            F.explode(F.array(F.struct("node", F.col("_low").alias("root")), F.struct(F.col("root").alias("node"), F.col("_low").alias("root")))).alias("e"))
        edges = stored(small.select("e.*").where("node <> root").distinct())
    return edges.withColumnRenamed("root", "component")


def _are_stars(edges: DataFrame) -> bool:
    """Does every node hang on a single root, which itself hangs on none?"""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(False).alias("is_root")).union(edges.select("root", F.lit(0), F.lit(True)))
    found = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("is_root").alias("is_root"))
    return found.agg(F.count_if((F.col("up") > 1) | ((F.col("up") == 1) & F.col("is_root")))).first()[0] == 0
