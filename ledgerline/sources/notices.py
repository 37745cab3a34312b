"""Object-created notification bodies flattened into arrival events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import origin_from_name

# Fields of an object-created notification body read by the loader.
NOTICE_BODY_SCHEMA = (
    "struct<Records: array<struct<s3: struct<bucket: struct<name: string>, "
    "object: struct<key: string, eTag: string>>>>>"
)
_REPLACEMENT = "�"


def decode_key(raw: Column) -> Column:
    """URL-decode an object key ('+' is a space, %XX a byte, bytes as UTF-8);
    the raw key when it is malformed or its bytes are not UTF-8."""
    decoded = F.try_url_decode(raw)
    broken = decoded.contains(_REPLACEMENT) & ~raw.contains(_REPLACEMENT)
    return F.when(decoded.isNull() | broken, raw).otherwise(decoded)


def arrival_events(notices: DataFrame) -> DataFrame:
    """One event per record of every parsable body; records without bucket or key
    are dropped, redeliveries kept.  Works on a batch or a streaming frame."""
    parsed = notices.select(
        "delivery_id", "received_at", F.from_json("body", NOTICE_BODY_SCHEMA).alias("_b")
    )
    records = parsed.select(
        "delivery_id", "received_at", F.posexplode("_b.Records").alias("record_index", "_r")
    )
    flat = records.select(
        "delivery_id",
        "received_at",
        F.col("record_index").cast("int").alias("record_index"),
        F.col("_r.s3.bucket.name").alias("bucket"),
        F.col("_r.s3.object.key").alias("raw_key"),
        F.col("_r.s3.object.eTag").alias("object_id"),
    ).where((F.col("bucket") != "") & (F.col("raw_key") != ""))
    keyed = flat.withColumn("key", decode_key(F.col("raw_key")))
    name = F.substring_index(F.col("key"), "/", -1)
    return keyed.select(
        "delivery_id", "received_at", "record_index", "bucket", "raw_key", "key",
        origin_from_name(name).alias("origem"), "object_id",
    )


def notice_targets(events: DataFrame, scheme: str = "s3a") -> DataFrame:
    """Distinct object paths named by the events: <scheme>://<bucket>/<key>."""
    path = F.concat(F.lit(f"{scheme}://"), F.col("bucket"), F.lit("/"), F.col("key"))
    return events.select(path.alias("path")).distinct()
