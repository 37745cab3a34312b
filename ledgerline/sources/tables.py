"""Reading the stored tables of a folder (one Parquet dataset per table)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when known.

    Columns are selected by name, so only what a query uses is read and the
    declared types are enforced.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class TableFolder:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def landing(self) -> DataFrame:
        return self.landing_files

    def ledger(self) -> DataFrame:
        return self.file_ledger

    def facts(self) -> DataFrame:
        return self.sale_facts

    def rejects(self) -> DataFrame:
        return self.sale_rejects

    def catalog(self) -> DataFrame:
        return self.product_catalog

    def notices(self) -> DataFrame:
        return self.arrival_notices
