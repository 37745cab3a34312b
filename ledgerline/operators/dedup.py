"""Business-key dedup across files and against stored facts.

The business key is (origem, venda_id_origem).  A key already stored is never
touched; among new rows the earliest processed arrival (modification time,
path, sha256) wins.  The winner of every key is found with one partial
aggregate (hot keys combine map-side), then joined back to the valid rows.
Most keys have one claim only, so a writing load stores the others and joins just these.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import MAX_FILE_LIST_BYTES, broadcast_if_small, is_small
from ledgerline.schemas import DROP_ALREADY_STORED, DROP_EARLIER_FILE

KEY = ["origem", "venda_id_origem"]
ARRIVED = ("modification_time", "path", "sha256")


def _claim(order) -> Column:
    return F.struct(F.lit(1).alias("tier"), *order)


def key_winners(valid: DataFrame, stored_keys: DataFrame, order=ARRIVED) -> DataFrame:
    """Per business key, the claim that wins: a stored fact (tier 0) or the
    new valid row that comes first in ``order`` (tier 1); ``_new`` is the number of new rows."""
    batch_origins = valid.select("origem").distinct()
    no_place = [F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in order]
    stored = stored_keys.select(*KEY).join(batch_origins, "origem", "left_semi").select(
        *KEY, F.struct(F.lit(0).alias("tier"), *no_place).alias("_c"))
    incoming = valid.select(*KEY, _claim(order).alias("_c"))
    return stored.unionByName(incoming).groupBy(*KEY).agg(F.min("_c").alias("_winner"), F.sum("_c.tier").alias("_new"))


def with_drop_reason(valid: DataFrame, stored_keys: DataFrame, order=ARRIVED, stage=None) -> DataFrame:
    """Add ``motivo_descarte``: 'ja_gravada' when the key is stored, else
    'arquivo_anterior' when an earlier arrival has it, else NULL (a new fact).

    ``stage`` writes a frame and reads it back.  With it, the keys that a new row may lose
    are stored first; while these are few, the valid rows stay where they are.
    """
    winners = key_winners(valid, stored_keys, order)
    if stage is not None:
        winners = broadcast_if_small(stage(winners.where("_new > 1 or (_new = 1 and _winner.tier = 0)")), MAX_FILE_LIST_BYTES)
    joined = valid.join(winners, KEY, "left")
    reason = (
        F.when(F.col("_winner.tier") == 0, F.lit(DROP_ALREADY_STORED))
        .when(F.col("_winner") != _claim(order), F.lit(DROP_EARLIER_FILE))
    )
    return joined.withColumn("motivo_descarte", reason).drop("_winner", "_new")


def with_drop_reason_by_file(valid: DataFrame, files: DataFrame, stored_keys: DataFrame, order=ARRIVED, stage=None) -> DataFrame:
    """As ``with_drop_reason``, for records whose files are listed in ``files`` (sha256, file_id and the columns of ``order``).

    While keys are compared, a record names its file by time and place among the files of
    that time, not by path, hash and id, which take more than its cells.  ``order`` ends
    with path and sha256.  A list too large to be sent to every task is not used.
    """
    *time, path, sha256 = order
    place = F.row_number().over(Window.partitionBy(*time).orderBy(path, sha256))
    listed = files.select("sha256", F.struct(*time, place.alias("place")).alias("_file"), "file_id", *time, path)
    if not is_small(listed, MAX_FILE_LIST_BYTES):
        return with_drop_reason(valid, stored_keys, order, stage)
    short = valid.drop("file_id", *time, path).join(F.broadcast(listed.select("sha256", "_file")), "sha256").drop("sha256")
    return with_drop_reason(short, stored_keys, ["_file"], stage).join(F.broadcast(listed), "_file").drop("_file")
