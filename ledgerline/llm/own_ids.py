"""Ids for documents whose doc_id is missing or stands for several texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import stored


def with_own_id(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``_own``, a number that only rows with the same id and text share.

    It is the doc_id, except for rows without one and for all but one of the
    texts that share one; theirs is made from id and text and is 2^62 or more.
    """
    text = F.xxhash64("text")
    shared = stored(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_shared"))
                    .agg(F.min(text).alias("_first"), F.max(text).alias("_last")).where("_first <> _last").select("_shared", "_first"))
    made = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    other = F.col("doc_id").isNull() | (F.col("_first") != text)
    return (docs.join(shared, F.col("doc_id") == F.col("_shared"), "left")
            .withColumn("_own", F.when(other, made).otherwise(F.col("doc_id"))).drop("_shared", "_first"))
