"""Facts, quarantine and marts rebuilt from the raw archive and the ledger."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ids import row_key
from ledgerline.operators import dedup, validation
from ledgerline.operators.joins import MAX_FILE_LIST_BYTES, broadcast_if_small, deal_files
from ledgerline.plans.ingest import OUTCOMES, Loader
from ledgerline.plans.load import CLASSIFIED_COLUMNS, RECORD_KEYS, typed_valid
from ledgerline.plans.objects import write_base
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import FACTS, LEDGER, MONEY_REVENUE, REJECTS, STATUS_DONE, STATUS_PROCESSING
from ledgerline.sources.csv_records import parse_records

LOST, DIFFERENT, RECOVERED = "perdido", "divergente", "recuperado"
#: The order in which contents got their business keys.
FINISHED = ("carga", "modification_time", "path", "sha256")


class Recovery(NamedTuple):
    """The new warehouse, and for each finished content what came back of it."""

    warehouse: Warehouse
    contents: DataFrame


def finished_contents(wh: Warehouse) -> DataFrame:
    """The ledger's finished contents with the sender of their facts and their place in FINISHED.

    Contents that were finished before the warehouse began have no logged arrival; they
    come first, by the time of their registration.  Those of later loads have the sender
    in the name of their archived object, also when a caller had named it.
    """
    arrivals = (wh.numbered_parts("outcomes", OUTCOMES, len(wh.log())).where("status = 'ok'").groupBy("sha256")
                .agg(F.min(F.struct(F.col("commit").alias("carga"), "modification_time", "path")).alias("_arrival")))
    done = wh.snapshot().ledger.where(F.col("status") == STATUS_DONE)
    here = F.col("_arrival").isNotNull()
    return done.join(arrivals, "sha256", "left").select(
        "sha256", "file_id", "size_bytes", "linhas_validas", "linhas_rejeitadas",
        F.when(here, F.regexp_extract("bronze_uri", "/origem=([^/]*)/", 1)).otherwise(F.col("origem")).alias("origem"),
        F.coalesce("_arrival.carga", F.lit(0)).alias("carga"),
        F.coalesce("_arrival.modification_time", "received_at").alias("modification_time"),
        F.coalesce("_arrival.path", F.lit("")).alias("path"))


def recover(wh: Warehouse, archived: DataFrame, catalog: DataFrame, root: str) -> Recovery:
    """A new warehouse at ``root`` with all that follows from the archived objects (``content``).

    Of ``wh`` only the ledger and the log of arrivals are read.  An object serves for the
    content whose hash its bytes have, whatever its name.  Contents keep their file ids,
    and a business key goes to the content that was finished first.  Contents without an
    object become unfinished; failed and unfinished ones stay as they are.
    """
    spark = wh.spark
    finished = wh.write_staging(finished_contents(wh), "finished")
    keys = broadcast_if_small(finished.select(*RECORD_KEYS, "carga"), MAX_FILE_LIST_BYTES)
    copies = wh.write_staging(archived.select("content", F.sha2("content", 256).alias("sha256")).join(keys, "sha256"), "copies")
    records = validation.classify(parse_records(deal_files(copies, finished), keep=(*RECORD_KEYS, "carga")), catalog, arrival_keys=("sha256",))
    # Of several objects with the same bytes one counts.
    classified = wh.write_staging(records.where("not _copia").select(
        *CLASSIFIED_COLUMNS, "carga", F.when(F.col("motivo").isNotNull(), validation.reject_payload()).alias("payload_raw")), "classified")

    counts = classified.groupBy("sha256").agg(F.count_if(F.col("motivo").isNull()).alias("_valid"), F.count_if(F.col("motivo").isNotNull()).alias("_rejected"))
    served = copies.select("sha256", F.lit(True).alias("_served")).distinct()
    zero = F.lit(0)
    found = wh.write_staging(finished.join(served, "sha256", "left").join(counts, "sha256", "left").select(
        "sha256", "file_id", "linhas_validas", "linhas_rejeitadas", "_served",
        F.coalesce("_valid", zero).cast("int").alias("_valid"), F.coalesce("_rejected", zero).cast("int").alias("_rejected")), "found")

    old = wh.snapshot().ledger.join(found.select("sha256", "_served", "_valid", "_rejected"), "sha256", "left")
    done, came_back = F.col("status") == STATUS_DONE, F.col("_served").isNotNull()
    count = lambda now, column: F.when(~done, F.col(column)).when(came_back, now).alias(column)
    ledger = old.select(
        *[c for c in LEDGER.fieldNames() if c != "status" and not c.startswith("linhas_")],
        F.when(done & ~came_back, F.lit(STATUS_PROCESSING)).otherwise(F.col("status")).alias("status"),
        count(F.col("_valid") + F.col("_rejected"), "linhas_total"), count(F.col("_valid"), "linhas_validas"),
        count(F.col("_rejected"), "linhas_rejeitadas"))
    new = Warehouse.create(spark, root, write_base(ledger, f"{root}/base-{uuid.uuid4().hex}"))

    valid = typed_valid(classified, "carga")
    nothing = spark.createDataFrame([], "origem string, venda_id_origem string")
    kept = dedup.with_drop_reason_by_file(valid, finished, nothing, FINISHED, lambda df: wh.write_staging(df, "intermediate")).where("motivo_descarte is null")
    new.write_part(kept.select("*", row_key(F.col("file_id"), F.col("linha_origem")).alias("venda_sk"), F.current_timestamp().alias("ingested_at"))
                   .select(*FACTS.fieldNames()), "facts")
    rejected = classified.where("motivo is not null").select(
        "*", row_key(F.lit("quarantine"), F.col("file_id"), F.col("linha_origem")).alias("id"), F.current_timestamp().alias("rejected_at"))
    new.write_part(rejected.select(*REJECTS.fieldNames()), "rejects")
    new.commit("load", 0)
    Loader(new, archived.limit(0), catalog).refresh_gold_if_behind()

    tables = new.snapshot()
    facts = tables.facts.groupBy("file_id").agg(F.count("*").alias("fatos"), F.sum("valor_total").alias("faturamento"))
    rejects = tables.rejects.groupBy("file_id").agg(F.count("*").alias("rejeitados"))
    as_recorded = F.col("linhas_validas").eqNullSafe(F.col("_valid")) & F.col("linhas_rejeitadas").eqNullSafe(F.col("_rejected"))
    state = F.when(F.col("_served").isNull(), F.lit(LOST)).when(as_recorded, F.lit(RECOVERED)).otherwise(F.lit(DIFFERENT))
    return Recovery(new, found.join(facts, "file_id", "left").join(rejects, "file_id", "left").select(
        "sha256", state.alias("situacao"), F.coalesce("fatos", zero).cast("bigint").alias("fatos"),
        F.coalesce("faturamento", zero).cast(MONEY_REVENUE).alias("faturamento"), F.coalesce("rejeitados", zero).cast("bigint").alias("rejeitados")))
