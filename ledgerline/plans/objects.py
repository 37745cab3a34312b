"""Loads whose input is a folder of landed objects."""

import uuid

from pyspark.sql import DataFrame

from ledgerline.plans.ingest import Loader
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import FACTS, LEDGER, REJECTS
from ledgerline.sources.objects import landed_objects


def load_copy(wh: Warehouse, arrivals: DataFrame, catalog: DataFrame, **options) -> DataFrame:
    """Copy ``arrivals`` to a table of the warehouse and load that; one outcome row for each."""
    copy = wh.path("arrivals", uuid.uuid4().hex)
    arrivals.write.parquet(copy)
    return Loader(wh, wh.spark.read.parquet(copy), catalog, **options).run().outcomes


def load_folder(wh: Warehouse, root: str, catalog: DataFrame, scheme: str = "s3a://", **options) -> DataFrame:
    """Load every object under ``root``; one outcome row for each.

    The objects are first copied to a table of the warehouse, so all steps of the
    load see the same bytes when objects are replaced meanwhile.
    """
    return load_copy(wh, landed_objects(wh.spark, root, scheme), catalog, **options)


def write_base(ledger: DataFrame, folder: str) -> str:
    """Tables for a warehouse to start from: ``ledger``, and no facts or rejects."""
    spark = ledger.sparkSession
    ledger.select(*LEDGER.fieldNames()).write.parquet(f"{folder}/file_ledger.parquet")
    spark.createDataFrame([], FACTS).write.parquet(f"{folder}/sale_facts.parquet")
    spark.createDataFrame([], REJECTS).write.parquet(f"{folder}/sale_rejects.parquet")
    return folder
