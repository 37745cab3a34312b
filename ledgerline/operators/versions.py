"""Every version of a sale that was ever received.

A load keeps the first row that it gets for a business key and drops later ones, also
when they correct it.  Here all of them are put in order, and a row whose values
differ from those before it starts a new version.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.dedup import KEY

VALUES = ["filial", "categoria", "produto", "data_venda", "quantidade", "valor_unitario"]


def sale_versions(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Versions of each sale, numbered from 1.

    ``stored`` has facts with ``ingested_at``, at most one for a key; ``valid`` has later
    receipts with ``modification_time``, ``path`` and ``sha256``.  A version is valid from
    its first receipt until that of the next one; values that return are a new version.
    """
    columns = [*KEY, "linha_origem", *VALUES, "valor_total"]
    receipts = stored.select(*columns, F.col("ingested_at").alias("valida_de"), F.lit(0).alias("_source")).unionByName(
        valid.select(*columns, F.col("modification_time").alias("valida_de"), F.lit(1).alias("_source"), "path", "sha256"),
        allowMissingColumns=True)
    received = Window.partitionBy(*KEY).orderBy("_source", "valida_de", "path", "sha256")
    values = F.struct(*VALUES)
    # The first receipt has none before it, and nothing equals that.
    changed = receipts.withColumn("_before", F.lag(values).over(received)).where(~values.eqNullSafe(F.col("_before")))
    return changed.select(
        *KEY, F.row_number().over(received).alias("versao"), "valida_de", F.lead("valida_de").over(received).alias("valida_ate"),
        "linha_origem", *VALUES, "valor_total")
