"""Running totals in groups that may hold a large share of all rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are in the order of ``bucket``, then ``order``.  Only the buckets' sums
    are brought together per group, so a hot group is spread over its buckets.
    ``df`` is read twice and has no null in ``keys`` and ``bucket``.
    """
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = (df.groupBy(*keys, bucket).agg(F.sum(value).alias("_sum"))
            .select(*keys, bucket, F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_before")))
    return (df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(sums, [*keys, bucket])
            .withColumn(name, F.col("_within") + F.col("_before")).drop("_within", "_before"))
