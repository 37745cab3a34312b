"""Corrections of what earlier loads have stored.

A sender may replace a file under the same path, and a quarantined record may get its
right product later.  Both change stored rows: a correction writes the rows that go
and those that take their place, and publishes them in one commit.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import dedup, validation
from ledgerline.operators.joins import MAX_FILE_LIST_BYTES, broadcast_if_small, deal_files
from ledgerline.plans.ingest import DECIDING, Loader, fact_rows
from ledgerline.plans.load import RECORD_KEYS, typed_valid
from ledgerline.plans.recovery import FINISHED, finished_contents
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import FACTS, LEDGER, REASON_BAD_PRODUCT, REJECTS, STATUS_RECEIVED
from ledgerline.sources.csv_records import parse_records

STORED, KEY_TAKEN = "gravada", "chave_ocupada"


def replaced_contents(landing: DataFrame) -> DataFrame:
    """``sha256`` of the contents that were followed by other bytes under every path where they landed."""
    sent = (landing.select("path", "modification_time", F.sha2("content", 256).alias("sha256"))
            .groupBy("path", "sha256").agg(F.max("modification_time").alias("_last")))
    newest = sent.groupBy("path").agg(F.max("_last").alias("_newest"))
    return (sent.join(newest, "path").groupBy("sha256").agg(F.bool_and(F.col("_last") < F.col("_newest")).alias("_replaced"))
            .where("_replaced").select("sha256"))


def recall_replaced(wh: Warehouse, landing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Undo the loading of replaced files; one row for each business key whose fact changed or went.

    Facts, quarantine and marts become what they would be had those files never
    arrived: a freed key goes to the next file that was loaded with a valid row for it,
    which is read again from ``landing``.  Files that were finished before the warehouse
    began stay.  A recalled content is 'recebido' in the ledger, and is loaded again
    if a later load is given it.  Recalling again changes nothing.
    """
    replaced = wh.write_staging(replaced_contents(landing), "replaced")
    nothing = wh.spark.createDataFrame([], "origem string, venda_id_origem string")
    number = None
    while number is None:
        wh.begin()
        tables = wh.snapshot()
        loaded = wh.write_staging(finished_contents(wh).where("carga > 0"), "loaded")
        recalled = wh.write_staging(loaded.join(replaced, "sha256", "left_semi").select("sha256", "file_id"), "recalled")
        gone = wh.write_staging(tables.facts.join(recalled, "file_id"), "recalled_facts")

        # Only files with fewer facts than valid rows have lost keys to others.
        facts = tables.facts.groupBy("file_id").agg(F.count("*").alias("_facts"))
        others = (loaded.join(recalled, "sha256", "left_anti").join(gone.select("origem").distinct(), "origem", "left_semi")
                  .join(facts, "file_id", "left").where(F.col("linhas_validas") > F.coalesce("_facts", F.lit(0))))
        heirs = wh.write_staging(others.select(*RECORD_KEYS, "carga", "size_bytes"), "heirs")
        keys = broadcast_if_small(heirs.drop("size_bytes"), MAX_FILE_LIST_BYTES)
        files = landing.select("path", "modification_time", "content").join(keys, ["path", "modification_time"])
        files = deal_files(files.where(F.sha2("content", 256) == F.col("sha256")), heirs)
        records = validation.classify(parse_records(files, keep=(*RECORD_KEYS, "carga")), catalog, arrival_keys=("sha256",))
        valid = typed_valid(records.where("not _copia"), "carga").join(gone.select(*dedup.KEY), dedup.KEY, "left_semi")
        valid = wh.write_staging(valid, "inheritable")
        new = dedup.with_drop_reason(valid, nothing, FINISHED).where("motivo_descarte is null")

        if recalled.isEmpty():
            break
        wh.write_part(gone.select(*FACTS.fieldNames()), "withdrawn_facts")
        wh.write_part(tables.rejects.join(recalled, "file_id", "left_semi").select(*REJECTS.fieldNames()), "withdrawn_rejects")
        wh.write_part(fact_rows(new, F.lit(datetime.now(timezone.utc))), "facts")
        unknown = F.lit(None).cast("int")
        undone = tables.ledger.join(recalled, "sha256", "left_semi").withColumns({
            "status": F.lit(STATUS_RECEIVED), "linhas_total": unknown, "linhas_validas": unknown, "linhas_rejeitadas": unknown})
        wh.write_part(undone.select(*LEDGER.fieldNames()), "ledger_events")
        number = wh.commit("correction", tables.seen, DECIDING)
    Loader(wh, landing.limit(0), catalog).refresh_gold_if_behind()
    after = new.select(*dedup.KEY, F.col("sha256").alias("sha256_depois"), F.col("valor_total").alias("valor_depois"))
    return gone.join(after, dedup.KEY, "left").select(
        *dedup.KEY, F.col("sha256").alias("sha256_antes"), F.col("valor_total").alias("valor_antes"), "sha256_depois", "valor_depois")


def reload_fixed(wh: Warehouse, classified: DataFrame, fixes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Move quarantined records whose product is corrected to the facts; one row for each correction.

    ``fixes`` has the right ``produto`` and ``categoria`` for a record (``sha256``,
    ``linha_origem``) of ``classified``, the records of the load that rejected it.
    Corrections that are no pair of the catalog, or whose record is no longer quarantined
    for its product, are left out.  A record whose business key is stored, or goes to an
    earlier correction, stays in quarantine.  Doing it again moves nothing.
    """
    pairs = fixes.join(catalog.select("produto", "categoria").distinct(), ["produto", "categoria"], "left_semi").select(
        "sha256", "linha_origem", F.col("produto").alias("c_produto"), F.col("categoria").alias("c_categoria"))
    wrong = classified.where(F.col("motivo") == REASON_BAD_PRODUCT).drop("c_produto", "c_categoria")
    fixed = wh.write_staging(typed_valid(wrong.join(pairs, ["sha256", "linha_origem"]).withColumn("motivo", F.lit(None))), "fixed")
    record, number = ["file_id", "linha_origem"], None
    while number is None:
        wh.begin()
        tables = wh.snapshot()
        waiting = fixed.join(tables.rejects.where(F.col("motivo") == REASON_BAD_PRODUCT), record, "left_semi")
        decided = wh.write_staging(dedup.with_drop_reason(waiting, tables.facts, (*dedup.ARRIVED, "linha_origem")), "decided")
        moved = decided.where("motivo_descarte is null")
        if moved.isEmpty():
            break
        wh.write_part(fact_rows(moved, F.lit(datetime.now(timezone.utc))), "facts")
        wh.write_part(tables.rejects.join(moved, record, "left_semi").select(*REJECTS.fieldNames()), "withdrawn_rejects")
        counts = moved.groupBy("sha256").agg(F.count("*").cast("int").alias("_moved"))
        recounted = tables.ledger.join(counts, "sha256").withColumns({
            "linhas_validas": F.col("linhas_validas") + F.col("_moved"), "linhas_rejeitadas": F.col("linhas_rejeitadas") - F.col("_moved")})
        wh.write_part(recounted.select(*LEDGER.fieldNames()), "ledger_events")
        number = wh.commit("correction", tables.seen, DECIDING)
    Loader(wh, wh.spark.createDataFrame([], "path string"), catalog).refresh_gold_if_behind()
    return decided.select(
        "sha256", "linha_origem", *dedup.KEY, "produto", "categoria", "valor_total",
        F.when(F.col("motivo_descarte").isNull(), STORED).otherwise(KEY_TAKEN).alias("resultado"))
