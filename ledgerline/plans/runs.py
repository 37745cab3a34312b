"""Jobs that load and write, over a folder of tables.

Each job starts a fresh warehouse on top of the folder's stored ledger, facts
and quarantine (read in place), loads the folder's landing arrivals and returns
what the load produced.  The warehouse lives under the session's
``spark.checkpoint.dir`` (a shared folder on a cluster), or under
``spark.sql.warehouse.dir`` when that is unset.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import marts
from ledgerline.operators.insights import suggest_products
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.versions import sale_versions
from ledgerline.plans.corrections import recall_replaced, reload_fixed
from ledgerline.plans.ingest import GOLD, OUTCOMES, SUMMARIES, Loader
from ledgerline.plans.load import LoadPlan
from ledgerline.plans.recovery import recover
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import FACTS, MONEY_REVENUE
from ledgerline.sources.notices import arrival_events, notice_targets
from ledgerline.sources.objects import landed_objects
from ledgerline.sources.tables import TableFolder


def work_root(spark: SparkSession) -> str:
    """A new folder for one job's warehouse, under the session's shared folder."""
    base = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base.rstrip('/')}/ledgerline-{uuid.uuid4().hex}"


def new_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.create(spark, work_root(spark), folder)


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing arrival in one batch; one outcome row per arrival."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    return Loader(wh, t.landing(), t.catalog()).run().outcomes


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing arrival and return the published summaries."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    Loader(wh, t.landing(), t.catalog()).run()
    return wh.table("summaries", SUMMARIES)


def archive_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing arrival and return the archive objects it wrote; the
    load records each object's URI on its ledger row when it closes the file."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    loader = Loader(wh, t.landing(), t.catalog())
    loader.run()
    return loader.archived


def ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a load after it registered and archived its contents, run it again,
    and return the final ledger: it equals the ledger of an uninterrupted load."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    first = Loader(wh, t.landing(), t.catalog())
    first.prepare()
    first.register()
    first.archive()
    Loader(wh, t.landing(), t.catalog()).run()
    return wh.snapshot().ledger.select(
        "sha256", "file_id", "original_name", "origem", "size_bytes", "received_at", "bronze_uri",
        "status", "linhas_total", "linhas_validas", "linhas_rejeitadas",
    )


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and store the indicator layer from the stored facts."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    loader = Loader(wh, t.landing(), t.catalog())
    return loader.refresh_gold()


def notice_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the landing objects named by arrival notifications.

    Targets are the distinct notified paths; each is loaded once however many
    notices name it.  Returns per target the number of landing arrivals and the
    load status of its latest arrival ('ausente' when it never landed).
    """
    t = TableFolder(spark, folder)
    targets = notice_targets(arrival_events(t.notices()))
    # The notified paths are metadata; broadcast them (after a size check) so
    # the landing bytes are filtered in place rather than shuffled.
    landing = t.landing().join(broadcast_if_small(targets), "path", "left_semi")
    wh = new_warehouse(spark, folder)
    outcomes = Loader(wh, landing, t.catalog()).run().outcomes
    latest = outcomes.groupBy("path").agg(
        F.count(F.lit(1)).alias("chegadas"),
        F.max_by("status", F.struct("modification_time", "sha256")).alias("status"),
    )
    out = targets.join(latest, "path", "left")
    return out.select(
        "path",
        F.coalesce(F.col("chegadas"), F.lit(0)).cast("bigint").alias("chegadas"),
        F.coalesce(F.col("status"), F.lit("ausente")).alias("status"),
    )


def load_missed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the announced files, then those that landed without a notification.

    One row per arrival, with what the load that took it made of it.
    """
    t = TableFolder(spark, folder)
    targets = broadcast_if_small(notice_targets(arrival_events(t.notices())))
    wh = new_warehouse(spark, folder)
    announced = Loader(wh, t.landing().join(targets, "path", "left_semi"), t.catalog()).run().outcomes
    missed = Loader(wh, t.landing().join(targets, "path", "left_anti"), t.catalog()).run().outcomes
    both = announced.withColumn("avisado", F.lit(True)).union(missed.withColumn("avisado", F.lit(False)))
    return both.select("path", "modification_time", "sha256", "avisado", "status", "validas", "rejeitadas", "total")


def arrival_month() -> Column:
    """The first day of the month of arrival, in UTC whatever the session's time zone."""
    return F.trunc(F.to_date(F.to_utc_timestamp("modification_time", F.current_timezone())), "month")


def load_by_month(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse after one load for each calendar month of arrivals, oldest first."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    month = arrival_month()
    for row in t.landing().select(month.alias("month")).distinct().orderBy("month").collect():
        Loader(wh, t.landing().where(month == F.lit(row["month"])), t.catalog()).run()
    return wh


def ingest_split_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load month by month; per content its ledger counts and what is stored of it.
    The tables end as they do after one load of everything."""
    return stored_by_content(load_by_month(spark, folder))


def stored_by_content(wh: Warehouse) -> DataFrame:
    """Per content its ledger counts and what is stored of it."""
    tables = wh.snapshot()
    facts = tables.facts.groupBy("file_id").agg(F.count("*").alias("fatos"), F.sum("valor_total").alias("faturamento"))
    rejects = tables.rejects.groupBy("file_id").agg(F.count("*").alias("rejeitados"))
    zero = F.lit(0)
    return tables.ledger.join(facts, "file_id", "left").join(rejects, "file_id", "left").select(
        "sha256", "status", "linhas_total", "linhas_validas", "linhas_rejeitadas",
        F.coalesce("fatos", zero).alias("fatos"), F.coalesce("faturamento", zero).cast(MONEY_REVENUE).alias("faturamento"),
        F.coalesce("rejeitados", zero).alias("rejeitados"))


def overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run a load for each month, each over all arrivals up to its end, and the last one twice, all at
    the same time.  Per content what is stored of it, and how many of the loads finished it."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    month = arrival_month()
    months = [r["month"] for r in t.landing().select(month.alias("month")).distinct().orderBy("month").collect()]

    def load(last) -> DataFrame:
        own = Warehouse.open(spark, wh.root)
        return Loader(own, t.landing().where(month <= F.lit(last)), t.catalog()).run().outcomes

    loads = months + months[-1:]
    with ThreadPoolExecutor(max(1, len(loads))) as together:
        outcomes = list(together.map(load, loads))
    finished = spark.createDataFrame([], "sha256 string, carga int")
    for number, outcome in enumerate(outcomes):
        finished = finished.union(outcome.where("status = 'ok'").select("sha256", F.lit(number)))
    counts = finished.distinct().groupBy("sha256").agg(F.count("*").alias("cargas_ok"))
    return stored_by_content(wh).join(counts, "sha256", "left").withColumn("cargas_ok", F.coalesce("cargas_ok", F.lit(0)))


def recover_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load every arrival, then rebuild facts, quarantine and marts from the archive, old and new, and
    the ledger alone; per finished content, whether all of it came back."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    loader = Loader(wh, t.landing(), t.catalog())
    loader.run()
    archived = t.archive_objects.select("content").union(landed_objects(spark, loader.archive_root).select("content"))
    return recover(wh, archived, t.catalog(), work_root(spark)).contents


def sale_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of each sale, from the stored facts and all valid rows of a load, and return that table."""
    t = TableFolder(spark, folder)
    plan = LoadPlan(t.landing(), t.ledger(), t.facts(), t.catalog())
    history = f"{work_root(spark)}/sale_versions"
    sale_versions(t.facts(), plan.valid_sales()).write.parquet(history)
    plan.release()
    return spark.read.parquet(history)


def recall_replaced_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every arrival, then undo the files that their sender has replaced under the same path; per
    business key that they held, the fact before and after."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    Loader(wh, t.landing(), t.catalog()).run()
    return recall_replaced(wh, t.landing(), t.catalog())


def reload_fixed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load every arrival, accept all suggested products for rejected records and load these again; per
    record, whether it is stored now."""
    t = TableFolder(spark, folder)
    loader = Loader(new_warehouse(spark, folder), t.landing(), t.catalog())
    loader.run()
    rejected = loader.plan.classified()
    fixes = suggest_products(rejected, t.catalog()).select(
        "sha256", "linha_origem", F.col("produto_sugerido").alias("produto"), F.col("categoria_sugerida").alias("categoria"))
    return reload_fixed(loader.wh, rejected, fixes, t.catalog())


def summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load month by month and list every summary that the loads published, newest arrival first."""
    log = load_by_month(spark, folder).table("summaries", SUMMARIES)
    return log.select(F.date_format(arrival_month(), "yyyy-MM").alias("carga"), "path", "modification_time", "file_id", "duplicado",
                      "validas", "rejeitadas", "faturamento_total", "quantidade_vendas", "ticket_medio",
                      ).orderBy(F.desc("modification_time"), F.desc("path"))


def ingest_origin_override(spark: SparkSession, folder: str, origem: str = "MATRIZ",
                           processed_at: datetime = datetime(2027, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Load every arrival as sent by ``origem``; per processed content, where it was
    archived and the facts that it added."""
    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    loader = Loader(wh, t.landing(), t.catalog(), origem=origem, now=processed_at)
    loader.run()
    added = wh.read_parts("facts", FACTS, [loader.load_commit]).groupBy("file_id").agg(
        F.count("*").alias("fatos"), F.sum("valor_total").alias("faturamento"))
    ledger = wh.snapshot().ledger.select("sha256", "file_id", F.col("origem").alias("origem_registro"), "status", "linhas_validas")
    key = F.substring_index("bronze_uri", f"s3://{loader.archive_bucket}/", -1)
    return loader.archived.select("sha256", key.alias("archive_key")).join(ledger, "sha256").join(added, "file_id", "left").select(
        "sha256", "origem_registro", "archive_key", "status", "linhas_validas",
        F.coalesce("fatos", F.lit(0)).alias("fatos"), F.coalesce("faturamento", F.lit(0)).cast(MONEY_REVENUE).alias("faturamento"))


def stored_gold(wh: Warehouse) -> DataFrame:
    gold = wh.latest_gold()
    return gold if gold is not None else marts.gold(wh.snapshot().facts)


__all__ = [
    "ingest_batch", "ingest_summary", "archive_raw_files", "ingest_resume", "gold_refresh",
    "notice_ingest", "OUTCOMES", "GOLD",
]


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing table as a stream; returns every micro-batch's outcomes."""
    from ledgerline.streaming.ingest import start_ingest_stream

    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    query = start_ingest_stream(spark, wh, _table_path(folder, "landing_files"), t.catalog())
    query.awaitTermination()
    return wh.table("outcomes", OUTCOMES)


def continuous_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing table as a stream and return the indicators kept current."""
    from ledgerline.streaming.ingest import start_ingest_stream

    t = TableFolder(spark, folder)
    wh = new_warehouse(spark, folder)
    query = start_ingest_stream(spark, wh, _table_path(folder, "landing_files"), t.catalog())
    query.awaitTermination()
    Loader(wh, t.landing().limit(0), t.catalog()).refresh_gold_if_behind()
    return stored_gold(wh)


def notice_stream_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the notification table as a stream into a sink and read it back."""
    from ledgerline.streaming.ingest import start_notice_stream

    root = work_root(spark)
    sink = f"{root}/arrival_events"
    query = start_notice_stream(spark, _table_path(folder, "arrival_notices"), sink, f"{root}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(sink)
