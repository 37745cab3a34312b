"""Join helpers with an explicit size check before broadcasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (in bytes of its values) that is shipped whole to every task.
MAX_BROADCAST_BYTES = 64 << 20
# The same for a list of files that is joined to their bytes or records, which take far more.
MAX_FILE_LIST_BYTES = 256 << 20
# Files of about this many bytes are parsed by one task.
PARSED_BYTES = 32 << 20


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether the values of ``df`` take at most ``max_bytes``."""
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0))
    return (df.agg(F.sum(width)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its values take at most ``max_bytes``.

    Beyond the bound the frame is returned unchanged, so the planner shuffles
    both sides, with the same result.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def spread_files(files: DataFrame, *keys: str) -> DataFrame:
    """Spread a frame of whole files over the cluster before a per-file parse.

    A landing table stored as a few large row groups is read by a few tasks;
    when it has fewer partitions than the cluster has cores, hash-partition it
    by ``keys`` so each file is parsed by one task but files run in parallel.
    A scan that is already wide enough is left alone (no shuffle of bytes).
    """
    target = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= target:
        return files
    return files.repartition(target, *keys)


def deal_files(files: DataFrame, listed: DataFrame) -> DataFrame:
    """Deal whole files out by ``sha256`` before they are parsed; ``listed`` has their ``size_bytes``.

    Looking for ids that a file repeats then moves no records, which take several times its bytes.
    """
    size = listed.agg(F.sum("size_bytes")).first()[0] or 0
    return files.repartition(max(files.sparkSession.sparkContext.defaultParallelism, size // PARSED_BYTES + 1), "sha256")
