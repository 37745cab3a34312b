"""Read-only jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` dataset per table) and returns a DataFrame; nothing is
written.  Jobs that load files compute the load with ``LoadPlan`` on top of the
stored ledger, facts and catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import parsing
from ledgerline.operators import audits, files, insights, marts, validation
from ledgerline.plans.load import LoadPlan, all_records, classify_all, landing_sales_by_branch
from ledgerline.schemas import SALE_FIELDS
from ledgerline.sources.notices import arrival_events
from ledgerline.sources.tables import TableFolder

ARRIVAL = ["path", "modification_time"]
RECORD = ["path", "modification_time", "linha_origem"]


def _plan(spark: SparkSession, folder: str) -> LoadPlan:
    t = TableFolder(spark, folder)
    return LoadPlan(t.landing(), t.ledger(), t.facts(), t.catalog())


# -- stored-table reports -------------------------------------------------------

def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rejects_by_reason(TableFolder(spark, folder).rejects())


def duplicate_hash_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_hash_audit(TableFolder(spark, folder).ledger())


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_key_audit(TableFolder(spark, folder).facts())


def lineage_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.lineage_counts(t.ledger(), t.facts(), t.rejects())


def ledger_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.ledger_fact_reconciliation(t.ledger(), t.facts(), t.rejects())


def fact_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fact_counts(TableFolder(spark, folder).facts())


def fact_counts_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fact_counts_by_branch(TableFolder(spark, folder).facts())


def ledger_listing(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ledger_listing(TableFolder(spark, folder).ledger())


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.constraint_audit(t.ledger(), t.facts(), t.rejects())


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.orphan_audit(t.ledger(), t.facts(), t.rejects())


def late_sales_triangle(spark: SparkSession, folder: str) -> DataFrame:
    return insights.late_sales_triangle(TableFolder(spark, folder).facts())


def sender_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return insights.sender_quality(t.ledger(), t.rejects())


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return insights.archive_audit(t.archive_objects, t.ledger())


def inspection_report(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.inspection_report(t.ledger(), t.facts(), t.rejects())


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return marts.kpis(TableFolder(spark, folder).facts())


def sales_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_by_branch(TableFolder(spark, folder).facts())


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_by_category(TableFolder(spark, folder).facts())


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_by_product(TableFolder(spark, folder).facts())


def revenue_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return marts.revenue_rankings(TableFolder(spark, folder).facts())


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_reconciliation(TableFolder(spark, folder).facts())


def gold_view(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator layer recomputed from the stored facts, without writing."""
    return marts.gold(TableFolder(spark, folder).facts())


# -- landing files ----------------------------------------------------------------

def origin_from_name(spark: SparkSession, folder: str) -> DataFrame:
    return files.names(TableFolder(spark, folder).landing())


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return files.fingerprints(TableFolder(spark, folder).landing())


def file_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).decisions.select("path", "modification_time", "sha256", "decisao", "file_id")


def first_arrival_per_content(spark: SparkSession, folder: str) -> DataFrame:
    fp = files.fingerprints(TableFolder(spark, folder).landing())
    return files.first_arrival_per_content(fp).drop("size_bytes")


def ledger_registration(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return files.ledger_registration(files.fingerprints(t.landing()), t.ledger())


def ledger_lookup_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return files.ledger_lookup_by_hash(files.fingerprints(t.landing()), t.ledger())


def invalid_utf8_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.invalid_utf8_files(TableFolder(spark, folder).landing())


def archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).archive_paths()


def arrival_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_events(TableFolder(spark, folder).notices())


# -- records of every landing arrival ------------------------------------------------

def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    return all_records(TableFolder(spark, folder).landing()).select(*RECORD, *SALE_FIELDS)


def clean_fields(spark: SparkSession, folder: str) -> DataFrame:
    records = all_records(TableFolder(spark, folder).landing()).select(*RECORD, *SALE_FIELDS)
    return validation.clean_fields(records)


def _parsed(spark: SparkSession, folder: str, field: str, parser, out: str) -> DataFrame:
    from ledgerline.functions.text import clean_cell
    records = all_records(TableFolder(spark, folder).landing())
    return records.select(*RECORD, F.col(field).alias("raw"), parser(clean_cell(F.col(field))).alias(out))


def parse_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder, "data_venda", parsing.sale_date, "data_venda")


def parse_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder, "quantidade", parsing.quantity, "quantidade")


def parse_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.functions.text import clean_cell
    records = all_records(TableFolder(spark, folder).landing())
    cleaned = clean_cell(F.col("valor_unitario"))
    return records.select(
        *RECORD, F.col("valor_unitario").alias("raw"),
        parsing.exact_price(cleaned).alias("preco_exato"),
        parsing.stored_price(cleaned).alias("valor_unitario"),
    )


def reject_payloads(spark: SparkSession, folder: str) -> DataFrame:
    records = all_records(TableFolder(spark, folder).landing())
    return records.select(*RECORD, validation.reject_payload().alias("payload_raw"))


def catalog_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    from ledgerline.functions.text import clean_cell
    records = all_records(t.landing()).select(
        *RECORD,
        clean_cell(F.col("produto")).alias("c_produto"),
        clean_cell(F.col("categoria")).alias("c_categoria"),
    )
    looked = validation.with_catalog(records, t.catalog())
    return looked.select(
        *RECORD, F.col("c_produto").alias("produto"), F.col("c_categoria").alias("categoria"),
        "categoria_catalogo", "no_catalogo",
    )


def category_of_product(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    from ledgerline.functions.text import clean_cell
    counts = all_records(t.landing()).groupBy(clean_cell(F.col("produto")).alias("produto")).agg(
        F.count(F.lit(1)).alias("registros"))
    cat = t.catalog().select("produto", "categoria")
    return counts.join(cat, "produto", "left").select("produto", "categoria", "registros")


def classified_records(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return classify_all(t.landing(), t.catalog()).select(*RECORD, "origem", "motivo", "detalhe")


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    c = classify_all(t.landing(), t.catalog()).where(F.col("motivo").isNull())
    return c.select(
        *RECORD,
        F.col("t_quantidade").alias("quantidade"),
        F.col("t_valor_unitario").alias("valor_unitario"),
        F.col("t_valor_total").alias("valor_total"),
    )


def in_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    c = classify_all(t.landing(), t.catalog()).where(F.col("motivo") == "duplicado_no_arquivo")
    return c.select(*RECORD, "origem", F.col("c_venda_id_origem").alias("venda_id_origem"),
                    F.col("linha_vencedora").cast("int").alias("linha_vencedora"))


# -- the load, computed without writing ---------------------------------------------

def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.plans.load import VALID_COLUMNS
    plan = _plan(spark, folder)
    return plan.released_with(plan.valid_sales().select(*VALID_COLUMNS))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return plan.released_with(plan.rejected_rows())


def cross_file_drops(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return plan.released_with(plan.cross_file_drops())


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return plan.released_with(plan.insert_if_absent())


def file_counts(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return plan.released_with(plan.file_counts())


def ledger_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return plan.released_with(plan.ledger_after().drop("flow_run_id"))


def facts_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return plan.released_with(plan.facts_after())


def rejects_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    plan = _plan(spark, folder)
    return plan.released_with(plan.rejects_after(t.rejects()))


def gold_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return plan.released_with(plan.gold_after())


def landing_sales_by_branch_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing_sales_by_branch(t.landing(), t.catalog())


def reject_fix_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return plan.released_with(insights.suggest_products(plan.classified(), plan.catalog))
