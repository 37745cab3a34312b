"""Deterministic identifiers, so a replayed load produces the same rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_text(seed: Column, namespace: str) -> Column:
    """A UUID-shaped id derived from text: the same input always gives the same id."""
    h = F.sha2(F.concat(F.lit(namespace + ":"), seed), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def file_id_for_content(sha256: Column) -> Column:
    """File id for a content never registered before, derived from its hash."""
    return uuid_from_text(sha256, "ledgerline-file")


def row_key(*cols: Column) -> Column:
    """A 64-bit label for a stored row; never used for joins or counts."""
    return F.abs(F.xxhash64(*cols))
