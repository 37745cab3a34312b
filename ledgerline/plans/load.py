"""The load of a set of landing arrivals on top of the stored tables, as lazy
DataFrames.

Nothing here writes.  ``LoadPlan`` derives, from the arrivals and the current
ledger, facts and catalog, every intermediate and final result of a load:
content decisions, parsed and classified records, new facts, quarantine rows,
per-file counts, and the ledger, fact, quarantine and indicator tables as they
stand after the load.  The writer in ``ledgerline.plans.warehouse`` persists
them; the read-only jobs return them directly.
"""

import weakref
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import base_name, origin_from_name
from ledgerline.operators import dedup, files, marts, validation
from ledgerline.operators.joins import MAX_FILE_LIST_BYTES, broadcast_if_small, deal_files, spread_files
from ledgerline.schemas import (
    DECISION_DUPLICATE,
    LEDGER,
    MONEY_PRICE,
    MONEY_TOTAL,
    STATUS_DONE,
    STATUS_FAILED,
)
from ledgerline.sources.csv_records import parse_records

VALID_COLUMNS = [
    "sha256", "linha_origem", "file_id", "origem", "filial", "categoria", "produto",
    "venda_id_origem", "data_venda", "quantidade", "valor_unitario", "valor_total",
]
REJECT_COLUMNS = ["sha256", "linha_origem", "file_id", "payload_raw", "motivo", "detalhe"]
FACT_COLUMNS = [
    "origem", "venda_id_origem", "file_id", "filial", "categoria", "produto", "data_venda",
    "quantidade", "valor_unitario", "valor_total", "linha_origem",
]


#: What is carried from a file to each of its records.
RECORD_KEYS = ("sha256", "file_id", "origem", "path", "modification_time")
# Columns of the classified records that the load's results read.
CLASSIFIED_COLUMNS = [
    "sha256", "file_id", "origem", "path", "modification_time", "linha_origem",
    "c_filial", "c_categoria", "c_produto", "c_venda_id_origem",
    "t_data_venda", "t_quantidade", "t_valor_unitario", "t_valor_total",
    "motivo", "detalhe", "linha_vencedora",
]


def all_records(landing: DataFrame) -> DataFrame:
    """Raw records of every landing arrival (no content dedup), with origin."""
    files = spread_files(landing, "path", "modification_time")
    return parse_records(files).withColumn("origem", origin_from_name(base_name(F.col("path"))))


def classify_all(landing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classified records of every landing arrival, keyed by (path, modification_time)."""
    return validation.classify(all_records(landing), catalog)


def typed_valid(classified: DataFrame, *keep: str) -> DataFrame:
    """Contract columns of records that passed every rule, and the columns ``keep``."""
    return classified.where(F.col("motivo").isNull()).select(
        *[c for c in ("sha256", "path", "modification_time") if c in classified.columns],
        "linha_origem",
        *([F.col("file_id")] if "file_id" in classified.columns else []),
        "origem",
        F.col("c_filial").alias("filial"),
        F.col("c_categoria").alias("categoria"),
        F.col("c_produto").alias("produto"),
        F.col("c_venda_id_origem").alias("venda_id_origem"),
        F.col("t_data_venda").alias("data_venda"),
        F.col("t_quantidade").alias("quantidade"),
        F.col("t_valor_unitario").cast(MONEY_PRICE).alias("valor_unitario"),
        F.col("t_valor_total").cast(MONEY_TOTAL).alias("valor_total"),
        *keep,
    )


@dataclass
class LoadOptions:
    """Per-load parameters; ``None`` means the current clock."""

    processed_at: Optional[Column] = None
    ingest_date: Optional[Column] = None
    archive_bucket: str = files.DEFAULT_ARCHIVE_BUCKET
    run_id: Optional[str] = None
    #: The sender of every file's records and archive object, in place of the one in its name.
    origem: Optional[str] = None


class LoadPlan:
    """Every result of one load, as lazy DataFrames."""

    def __init__(self, landing: DataFrame, ledger: DataFrame, facts: DataFrame,
                 catalog: DataFrame, options: LoadOptions = None):
        self.options = options or LoadOptions()
        self.arrived = landing
        landing = spread_files(landing, "path", "modification_time")
        self.landing = landing
        self.ledger = ledger
        self.facts = facts
        self.catalog = catalog
        self.processed_at = (self.options.processed_at if self.options.processed_at is not None
                             else F.current_timestamp())

        # Content is read once for hashing and the UTF-8 check; only metadata
        # flows through the dedup joins.  The metadata is small and is cached,
        # so the bytes are hashed once however many results use it.
        fp = self.fingerprint(landing).persist()
        self._fp = fp
        self.fingerprints = fp.drop("utf8_ok")
        self._classified = None
        self._renewed = False
        #: Writes an intermediate and reads it back, in a load that writes.
        self.stage = None
        self._decide(files.file_decisions(fp, ledger))

    def fingerprint(self, landing: DataFrame) -> DataFrame:
        """Hash, size and names of each arrival, and whether it is UTF-8."""
        return files.fingerprints(landing, with_utf8=True)

    def _decide(self, decisions: DataFrame) -> None:
        self.decisions = decisions
        self._left = None
        self.processed = files.processed_arrivals(decisions)
        if self.options.origem is not None:
            self.processed = self.processed.withColumn("origem", F.lit(self.options.origem))

    def renew(self, ledger: DataFrame, facts: DataFrame) -> None:
        """Decide again on later tables.  Contents that other loads have finished drop out."""
        self.ledger, self.facts, self._renewed = ledger, facts, True
        self._decide(files.file_decisions(self._fp, ledger))

    def use_staged(self, decisions: DataFrame = None, classified: DataFrame = None) -> "LoadPlan":
        """Replace computed intermediates by copies already written, so later
        results read them instead of recomputing from the landing bytes."""
        if decisions is not None:
            self._decide(decisions)
        if classified is not None:
            self._classified, self._renewed = classified, False
        return self

    # -- files ---------------------------------------------------------------

    def processed_content(self, landing: DataFrame = None) -> DataFrame:
        """Landing rows of the processed arrivals, with their bytes."""
        keys = broadcast_if_small(self.processed.select("path", "modification_time", "sha256", "file_id", "origem", "original_name"),
                                  MAX_FILE_LIST_BYTES)
        joined = (self.landing if landing is None else landing).select("path", "modification_time", "content").join(
            keys, ["path", "modification_time"]
        )
        # A path re-sent at the same instant with other bytes must not borrow them.
        return joined.where(F.sha2(F.col("content"), 256) == F.col("sha256"))

    def archive_paths(self) -> DataFrame:
        return files.archive_paths(self.processed, self.options.ingest_date, self.options.archive_bucket)

    def content_to_archive(self) -> DataFrame:
        """Each processed content with its archive key; exact copies of a landing row repeat it."""
        return files.archive_paths(self.processed_content(), self.options.ingest_date, self.options.archive_bucket, keep=("content",))

    def registration(self) -> DataFrame:
        """Ledger entries for contents never registered (status 'processando')."""
        reg = files.ledger_registration(self.fingerprints, self.ledger, self.processed_at)
        return reg.withColumn("flow_run_id", F.lit(self.options.run_id).cast("string"))

    # -- records ---------------------------------------------------------------

    def records(self) -> DataFrame:
        """Raw records of the processed arrivals, with RECORD_KEYS."""
        return parse_records(deal_files(self.processed_content(self.arrived), self.processed), keep=RECORD_KEYS)

    def record_tasks(self) -> Optional[int]:
        """Into how many tasks records are dealt by id, if they have to be; those of a usual file stay together."""
        return None

    def classified_once(self) -> DataFrame:
        """As ``classified``, but worked out again at each use."""
        classified = validation.classify(self.records(), self.catalog, arrival_keys=("sha256",), tasks=self.record_tasks())
        # Exact copies of one landing row yield identical records; keep one.
        payload = F.when(F.col("motivo").isNotNull(), validation.reject_payload()).alias("payload_raw")
        return classified.where(~F.col("_copia")).select(*CLASSIFIED_COLUMNS, payload)

    def classified(self) -> DataFrame:
        """Classified records of the processed arrivals, one row per (sha256, record)."""
        if self._classified is not None:
            if self._renewed:
                if self._left is None:
                    self._left = broadcast_if_small(self.processed.select("sha256"), MAX_FILE_LIST_BYTES)
                return self._classified.join(self._left, "sha256", "left_semi")
            return self._classified
        # Every result of the load reads these rows, so only the columns they
        # need are kept (spilling to disk if needed) instead of parsing twice.
        self._classified = self.classified_once().persist()
        return self._classified

    def released_with(self, result: DataFrame) -> DataFrame:
        """``result``; the cached intermediates go when the caller drops it."""
        weakref.finalize(result, self.release).atexit = False
        return result

    def release_classified(self) -> None:
        """Drop the cached records."""
        if self._classified is not None:
            self._classified.unpersist()

    def release(self) -> None:
        """Drop the cached intermediates of this plan."""
        self._fp.unpersist()
        self.release_classified()

    def valid_sales(self) -> DataFrame:
        return typed_valid(self.classified())

    def rejected_rows(self) -> DataFrame:
        c = self.classified().where(F.col("motivo").isNotNull())
        return c.select("sha256", "linha_origem", "file_id", "payload_raw", "motivo", "detalhe")

    def _valid_with_drop_reason(self) -> DataFrame:
        return dedup.with_drop_reason_by_file(self.valid_sales(), self.processed, self.facts, stage=self.stage)

    def cross_file_drops(self) -> DataFrame:
        d = self._valid_with_drop_reason().where(F.col("motivo_descarte").isNotNull())
        return d.select("sha256", "linha_origem", "origem", "venda_id_origem", "motivo_descarte")

    def insert_if_absent(self) -> DataFrame:
        d = self._valid_with_drop_reason().where(F.col("motivo_descarte").isNull())
        return d.select(*VALID_COLUMNS)

    def file_counts(self) -> DataFrame:
        """Per processed content: status and total/valid/rejected counts."""
        counts = self.classified().groupBy("sha256").agg(
            F.count(F.lit(1)).alias("_total"),
            F.count_if(F.col("motivo").isNull()).alias("_valid"),
        )
        out = self.processed.select("sha256", "file_id", "utf8_ok").join(counts, "sha256", "left")
        failed = ~F.coalesce(F.col("utf8_ok"), F.lit(True))

        def count(expr: Column) -> Column:
            return F.when(failed, F.lit(None)).otherwise(F.coalesce(expr, F.lit(0))).cast("int")

        return out.select(
            "sha256", "file_id",
            F.when(failed, F.lit(STATUS_FAILED)).otherwise(F.lit(STATUS_DONE)).alias("status"),
            count(F.col("_total")).alias("linhas_total"),
            count(F.col("_valid")).alias("linhas_validas"),
            count(F.col("_total") - F.col("_valid")).alias("linhas_rejeitadas"),
        )

    # -- state after the load ---------------------------------------------------

    def ledger_after(self) -> DataFrame:
        """The whole ledger after the load, one row per content."""
        counts = self.file_counts()
        archive = self.archive_paths().select("sha256", F.col("bronze_uri").alias("_new_uri"))
        reg = self.registration().select(
            "sha256", "file_id", "original_name", "origem", "size_bytes", "received_at",
            F.lit(None).cast("string").alias("bronze_uri"), "flow_run_id", "status",
            F.lit(None).cast("int").alias("linhas_total"),
            F.lit(None).cast("int").alias("linhas_validas"),
            F.lit(None).cast("int").alias("linhas_rejeitadas"),
        )
        before = self.ledger.select(*[f.name for f in LEDGER.fields]).unionByName(reg)
        touched = counts.join(archive, "sha256", "left").select(
            "sha256",
            F.col("status").alias("_status"),
            F.col("linhas_total").alias("_lt"),
            F.col("linhas_validas").alias("_lv"),
            F.col("linhas_rejeitadas").alias("_lr"),
            "_new_uri",
        )
        after = before.join(touched, "sha256", "left")
        hit = F.col("_status").isNotNull()
        return after.select(
            "sha256", "file_id", "original_name", "origem", "size_bytes", "received_at",
            F.when(hit & (F.col("_status") == STATUS_DONE), F.col("_new_uri"))
            .otherwise(F.col("bronze_uri")).alias("bronze_uri"),
            "flow_run_id",
            F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status"),
            F.when(hit, F.col("_lt")).otherwise(F.col("linhas_total")).alias("linhas_total"),
            F.when(hit, F.col("_lv")).otherwise(F.col("linhas_validas")).alias("linhas_validas"),
            F.when(hit, F.col("_lr")).otherwise(F.col("linhas_rejeitadas")).alias("linhas_rejeitadas"),
        )

    def facts_after(self) -> DataFrame:
        """Stored facts unchanged plus the new rows, without writer-chosen columns."""
        return self.facts.select(*FACT_COLUMNS).unionByName(self.insert_if_absent().select(*FACT_COLUMNS))

    def rejects_after(self, rejects: DataFrame) -> DataFrame:
        cols = ["file_id", "linha_origem", "payload_raw", "motivo", "detalhe"]
        return rejects.select(*cols).unionByName(self.rejected_rows().select(*cols))

    def gold_after(self) -> DataFrame:
        return marts.gold(self.facts_after())

    def outcomes(self) -> DataFrame:
        """One row per landing arrival: status, file id and counts."""
        counts = self.file_counts().select(
            "sha256", F.col("status").alias("_status"), "linhas_total", "linhas_validas", "linhas_rejeitadas")
        d = self.decisions.join(counts, "sha256", "left")
        dup = F.col("decisao") == DECISION_DUPLICATE
        failed = ~dup & (F.col("_status") == STATUS_FAILED)
        status = F.when(dup, F.lit("duplicado")).when(failed, F.lit(STATUS_FAILED)).otherwise(F.lit("ok"))

        def count(c: str) -> Column:
            return F.when(dup, F.lit(0)).when(failed, F.lit(None)).otherwise(F.col(c)).cast("int")

        return d.select(
            "path", "modification_time", "sha256", status.alias("status"), "file_id",
            count("linhas_validas").alias("validas"),
            count("linhas_rejeitadas").alias("rejeitadas"),
            count("linhas_total").alias("total"),
        )


def landing_sales_by_branch(landing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Branch measures from the landing files alone, as if nothing was stored."""
    spark = landing.sparkSession
    empty_ledger = spark.createDataFrame([], LEDGER)
    empty_facts = spark.createDataFrame([], "origem string, venda_id_origem string")
    plan = LoadPlan(landing, empty_ledger, empty_facts, catalog)
    return plan.released_with(marts.sales_by_branch(plan.insert_if_absent()))
