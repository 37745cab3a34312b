"""File-level operators: fingerprints, content dedup, ledger registration and
archive naming.  They work on metadata only; the content column is read once
to hash it and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ids import file_id_for_content
from ledgerline.functions.text import base_name, origin_from_name
from ledgerline.schemas import (
    DECISION_DUPLICATE,
    DECISION_NEW,
    DECISION_RESUME,
    STATUS_DONE,
    STATUS_PROCESSING,
)
from ledgerline.sources.csv_records import is_utf8

DEFAULT_ARCHIVE_BUCKET = "arquivo-bruto"


def names(landing: DataFrame) -> DataFrame:
    """Base name and sending origin of each arrival, from its path."""
    name = base_name(F.col("path"))
    return landing.select("path", "modification_time", name.alias("original_name")).withColumn(
        "origem", origin_from_name(F.col("original_name"))
    )


def fingerprints(landing: DataFrame, with_utf8: bool = False) -> DataFrame:
    """SHA-256 (lower-case hex) and byte size of every arrival, with name and
    origin; optionally whether the bytes are valid UTF-8 (same single scan)."""
    name = base_name(F.col("path"))
    extra = [is_utf8(F.col("content")).alias("utf8_ok")] if with_utf8 else []
    return landing.select(
        "path",
        "modification_time",
        name.alias("original_name"),
        origin_from_name(name).alias("origem"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.octet_length(F.col("content")).cast("bigint").alias("size_bytes"),
        *extra,
    )


def invalid_utf8_files(landing: DataFrame) -> DataFrame:
    """Arrivals whose bytes are not well-formed UTF-8 (they end as failed loads)."""
    bad = landing.where(~is_utf8(F.col("content")))
    return fingerprints(bad).select("path", "modification_time", "original_name", "sha256")


def arrival_order() -> Column:
    """Arrival order of a landing row: modification time, then path."""
    return F.struct(F.col("modification_time"), F.col("path"))


def first_arrival_per_content(fp: DataFrame) -> DataFrame:
    """The earliest arrival of each distinct content and the number of arrivals.

    A min over a struct is a partial aggregate, so a content sent very many
    times is combined map-side before the shuffle.
    """
    first = F.min(F.struct("modification_time", "path", "original_name", "origem", "size_bytes"))
    return fp.groupBy("sha256").agg(first.alias("_f"), F.count(F.lit(1)).alias("chegadas")).select(
        "sha256",
        F.col("_f.path").alias("path"),
        F.col("_f.modification_time").alias("modification_time"),
        F.col("_f.original_name").alias("original_name"),
        F.col("_f.origem").alias("origem"),
        "chegadas",
        F.col("_f.size_bytes").alias("size_bytes"),
    )


def ledger_by_content(ledger: DataFrame) -> DataFrame:
    """One ledger entry per sha256: whether any entry is done, and the earliest
    entry's identity (a correct ledger already holds one entry per content)."""
    earliest = F.min_by(
        F.struct("file_id", "original_name", "origem", "size_bytes", "received_at", "bronze_uri",
                 "flow_run_id", "status", "linhas_total", "linhas_validas", "linhas_rejeitadas"),
        F.struct("received_at", "file_id"),
    )
    return ledger.groupBy("sha256").agg(
        F.max(F.col("status") == STATUS_DONE).alias("ja_concluido"), earliest.alias("entrada")
    )


def file_decisions(fp: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per arrival: 'duplicado' (content done in the ledger or seen on an earlier
    arrival), 'retomado' (content registered but unfinished) or 'novo'; and the
    file id (the ledger's, else one derived from the content hash)."""
    firsts = fp.groupBy("sha256").agg(F.min(arrival_order()).alias("_first"))
    known = ledger_by_content(ledger).select(
        "sha256", "ja_concluido", F.col("entrada.file_id").alias("_ledger_file_id")
    )
    joined = fp.join(firsts, "sha256").join(known, "sha256", "left")
    earlier_copy = arrival_order() > F.col("_first")
    decision = (
        F.when(F.coalesce(F.col("ja_concluido"), F.lit(False)) | earlier_copy, F.lit(DECISION_DUPLICATE))
        .when(F.col("_ledger_file_id").isNotNull(), F.lit(DECISION_RESUME))
        .otherwise(F.lit(DECISION_NEW))
    )
    extra = ["utf8_ok"] if "utf8_ok" in fp.columns else []
    return joined.select(
        "path",
        "modification_time",
        "sha256",
        decision.alias("decisao"),
        F.coalesce(F.col("_ledger_file_id"), file_id_for_content(F.col("sha256"))).alias("file_id"),
        "original_name",
        "origem",
        "size_bytes",
        *extra,
    )


def processed_arrivals(decisions: DataFrame) -> DataFrame:
    """The arrivals a load processes: per content whose decision is new or resume,
    its first such arrival (exact copies of one landing row collapse to one)."""
    todo = decisions.where(F.col("decisao").isin(DECISION_NEW, DECISION_RESUME))
    fields = ["modification_time", "path", "file_id", "decisao", "original_name", "origem", "size_bytes"]
    fields += ["utf8_ok"] if "utf8_ok" in decisions.columns else []
    pick = F.min(F.struct(*fields))
    return todo.groupBy("sha256").agg(pick.alias("_a")).select("sha256", "_a.*")


def ledger_registration(fp: DataFrame, ledger: DataFrame, registered_at: Column = None) -> DataFrame:
    """New ledger entries, in processing state, for contents never registered."""
    registered_at = registered_at if registered_at is not None else F.current_timestamp()
    firsts = first_arrival_per_content(fp)
    fresh = firsts.join(ledger.select("sha256"), "sha256", "left_anti")
    return fresh.select(
        "sha256",
        file_id_for_content(F.col("sha256")).alias("file_id"),
        "original_name",
        "origem",
        "size_bytes",
        registered_at.alias("received_at"),
        F.lit(STATUS_PROCESSING).alias("status"),
    )


def ledger_lookup_by_hash(fp: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger entry of every distinct landing content that the ledger holds."""
    seen = fp.select("sha256").distinct()
    entries = ledger_by_content(ledger)
    return seen.join(entries, "sha256").select(
        "sha256",
        *[F.col(f"entrada.{c}").alias(c) for c in (
            "file_id", "original_name", "origem", "status",
            "linhas_total", "linhas_validas", "linhas_rejeitadas")],
    )


def archive_key(ingest_date: Column, origem: Column, sha256: Column, name: Column) -> Column:
    """Content-addressed key of the raw copy: ingest_date=D/origem=O/<sha256>__<name>."""
    return F.concat(
        F.lit("ingest_date="), F.date_format(ingest_date, "yyyy-MM-dd"),
        F.lit("/origem="), origem, F.lit("/"), sha256, F.lit("__"), name,
    )


def archive_paths(processed: DataFrame, ingest_date: Column = None,
                  bucket: str = DEFAULT_ARCHIVE_BUCKET, keep=()) -> DataFrame:
    """Archive object of each processed content, named from its processed arrival; with the columns ``keep``."""
    ingest_date = ingest_date if ingest_date is not None else F.current_date()
    key = archive_key(ingest_date, F.col("origem"), F.col("sha256"), F.col("original_name"))
    return processed.select(
        "sha256", "original_name", "origem", key.alias("archive_key"), *keep,
    ).withColumn("bronze_uri", F.concat(F.lit(f"s3://{bucket}/"), F.col("archive_key")))


# DuckDB statements over the landing and ledger tables stating what the file
# operators return; the tests compare the DataFrame results with them.
_NAME_SQL = "regexp_extract(path, '[^/]*$')"
_ORIGIN_SQL = (
    f"CASE WHEN strpos({_NAME_SQL}, '_') > 0 THEN split_part({_NAME_SQL}, '_', 2) ELSE 'DESCONHECIDA' END"
)
ORIGIN_FROM_NAME_SQL = (
    f"SELECT path, modification_time, {_NAME_SQL} AS original_name, {_ORIGIN_SQL} AS origem FROM landing_files"
)
FILE_FINGERPRINTS_SQL = (
    f"SELECT path, modification_time, {_NAME_SQL} AS original_name, {_ORIGIN_SQL} AS origem, "
    "sha256(content) AS sha256, CAST(octet_length(content) AS BIGINT) AS size_bytes FROM landing_files"
)
FIRST_ARRIVAL_PER_CONTENT_SQL = f"""
WITH fp AS ({FILE_FINGERPRINTS_SQL})
SELECT sha256, arg_min(path, (modification_time, path)) AS path,
       min(modification_time) AS modification_time,
       arg_min(original_name, (modification_time, path)) AS original_name,
       arg_min(origem, (modification_time, path)) AS origem,
       COUNT(*) AS chegadas
FROM fp GROUP BY sha256
"""
_DERIVED_ID_SQL = """(WITH h AS (SELECT sha256('ledgerline-file:' || fp.sha256) AS x)
  SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-5' || substr(x, 14, 3) || '-' || substr(x, 17, 4)
         || '-' || substr(x, 21, 12) FROM h)"""
FILE_DEDUP_SQL = f"""
WITH fp AS ({FILE_FINGERPRINTS_SQL}),
     lg AS (SELECT sha256, bool_or(status = 'concluido') AS done,
                   arg_min(file_id, (received_at, file_id)) AS file_id FROM file_ledger GROUP BY sha256)
SELECT fp.path, fp.modification_time, fp.sha256,
       CASE WHEN COALESCE(lg.done, FALSE) OR EXISTS (
                 SELECT 1 FROM fp e WHERE e.sha256 = fp.sha256
                   AND (e.modification_time, e.path) < (fp.modification_time, fp.path)) THEN 'duplicado'
            WHEN lg.file_id IS NOT NULL THEN 'retomado' ELSE 'novo' END AS decisao,
       COALESCE(lg.file_id, {_DERIVED_ID_SQL}) AS file_id
FROM fp LEFT JOIN lg ON lg.sha256 = fp.sha256
"""
LEDGER_LOOKUP_BY_HASH_SQL = f"""
WITH fp AS ({FILE_FINGERPRINTS_SQL})
SELECT l.sha256, l.file_id, l.original_name, l.origem, l.status,
       l.linhas_total, l.linhas_validas, l.linhas_rejeitadas
FROM file_ledger l WHERE l.sha256 IN (SELECT sha256 FROM fp)
"""
