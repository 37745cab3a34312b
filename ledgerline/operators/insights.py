"""Reports for the people who run the loads: late revenue, senders to call,
damaged archive objects and rejected records that a catalog name would mend."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import measures
from ledgerline.functions.text import base_name
from ledgerline.schemas import MONEY_REVENUE, MONEY_TOTAL, REASON_BAD_PRODUCT, STATUS_DONE


def late_sales_triangle(facts: DataFrame) -> DataFrame:
    """Revenue of each sale month by the month it arrived in, and what was known by then."""
    months = facts.groupBy(
        F.trunc("data_venda", "month").alias("mes_venda"),
        F.trunc(F.to_date("ingested_at"), "month").alias("mes_chegada"),
    ).agg(*measures())
    known = Window.partitionBy("mes_venda").orderBy("mes_chegada").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "mes_venda", "mes_chegada", F.col("quantidade_vendas").alias("vendas"), "faturamento",
        F.sum("faturamento").over(known).cast(MONEY_REVENUE).alias("faturamento_acumulado"),
    )


def sender_quality(ledger: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per sender: its files, how many are unfinished, and how often and why its records are rejected."""
    done = F.col("status") == STATUS_DONE
    senders = ledger.groupBy("origem").agg(
        F.count("*").alias("arquivos"),
        F.count_if(~done).alias("inacabados"),
        F.coalesce(F.sum(F.when(done, F.col("linhas_total"))), F.lit(0)).alias("registros"),
        F.max("received_at").alias("ultimo_envio"),
    )
    # Rejects are counted per file before they meet the ledger, so no sender's rejects gather in one task.
    by_file = rejects.groupBy("file_id", "motivo").agg(F.count("*").alias("_n"))
    reasons = (by_file.join(ledger.select("file_id", "origem").distinct(), "file_id")
               .groupBy("origem", "motivo").agg(F.sum("_n").alias("_n"))
               .groupBy("origem").agg(F.sum("_n").alias("_rejected"),
                                      F.min(F.struct(-F.col("_n"), "motivo")).alias("_top")))
    rejected = F.coalesce("_rejected", F.lit(0))
    rate = (rejected * 100).cast("decimal(18,0)") / F.col("registros").cast("decimal(18,0)")
    return senders.join(reasons, "origem", "left").select(
        "origem", "arquivos", "inacabados", "registros", rejected.alias("rejeitados"),
        F.when(F.col("registros") > 0, F.round(rate, 2).cast(MONEY_REVENUE)).alias("taxa_rejeicao"),
        F.col("_top.motivo").alias("motivo_principal"), "ultimo_envio",
    )


def archive_audit(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Archived objects whose bytes don't have the hash in their key ('alterado'),
    and objects that the ledger names but the archive lacks ('ausente')."""
    expected = F.substring_index(base_name(F.col("uri")), "__", 1)
    found = F.sha2("content", 256)
    stored = objects.groupBy("uri").agg(F.min(F.when(found != expected, found)).alias("sha256_atual"), F.lit(True).alias("_stored"))
    named = ledger.where("bronze_uri is not null").groupBy(F.col("bronze_uri").alias("uri")).agg(F.count("*").alias("arquivos"))
    problem = F.when(F.col("_stored").isNull(), "ausente").when(F.col("sha256_atual").isNotNull(), "alterado")
    return (stored.join(named, "uri", "full").withColumn("problema", problem).where("problema is not null")
            .select("uri", "problema", expected.alias("sha256_esperado"), "sha256_atual",
                    F.coalesce("arquivos", F.lit(0)).alias("arquivos")))


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without accents, case and extra white space (Spark has no Unicode decomposition)."""
    def plain(name):
        if name is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        return re.sub(r"\s+", " ", letters.lower())
    return names.map(plain)


def suggest_products(classified: DataFrame, catalog: DataFrame) -> DataFrame:
    """For records rejected for their product: the only catalog product whose name
    is the same but for accents, case and white space."""
    wrong = classified.where(F.col("motivo") == REASON_BAD_PRODUCT)
    meant = (catalog.select("produto", "categoria").distinct().withColumn("_plain", plain_name("produto")).groupBy("_plain")
             .agg(F.count("*").alias("_n"), F.min("produto").alias("produto_sugerido"), F.min("categoria").alias("categoria_sugerida"))
             .where("_n = 1"))
    names = wrong.select("c_produto").distinct().withColumn("_plain", plain_name("c_produto")).join(meant, "_plain")
    return wrong.join(names, "c_produto").select(
        "sha256", "linha_origem", F.col("c_produto").alias("produto"), F.col("c_categoria").alias("categoria"),
        "produto_sugerido", "categoria_sugerida",
        (F.col("t_quantidade") * F.col("t_valor_unitario")).cast(MONEY_TOTAL).alias("valor_total"),
    )


# DuckDB statements of what the reports return; the tests compare both.
LATE_SALES_TRIANGLE_SQL = """
WITH months AS (
  SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes_venda,
         CAST(date_trunc('month', ingested_at) AS DATE) AS mes_chegada,
         COUNT(*) AS vendas, SUM(valor_total) AS faturamento
  FROM sale_facts GROUP BY ALL)
SELECT *, SUM(faturamento) OVER (PARTITION BY mes_venda ORDER BY mes_chegada) AS faturamento_acumulado FROM months
"""
SENDER_QUALITY_SQL = """
WITH reasons AS (
  SELECT f.origem, motivo, COUNT(*) AS n
  FROM sale_rejects JOIN (SELECT DISTINCT origem, file_id FROM file_ledger) f USING (file_id) GROUP BY ALL),
rejected AS (
  SELECT origem, CAST(SUM(n) AS BIGINT) AS n, FIRST(motivo ORDER BY n DESC, motivo) AS motivo FROM reasons GROUP BY origem),
senders AS (
  SELECT origem, COUNT(*) AS arquivos, COUNT(*) FILTER (status <> 'concluido') AS inacabados,
         CAST(COALESCE(SUM(linhas_total) FILTER (status = 'concluido'), 0) AS BIGINT) AS registros, MAX(received_at) AS ultimo_envio
  FROM file_ledger GROUP BY origem)
SELECT origem, arquivos, inacabados, registros, COALESCE(n, 0) AS rejeitados,
       CASE WHEN registros > 0 THEN
         CAST(CAST((20000 * COALESCE(n, 0) + registros) // (2 * registros) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS taxa_rejeicao,
       motivo AS motivo_principal, ultimo_envio
FROM senders LEFT JOIN rejected USING (origem)
"""
ARCHIVE_AUDIT_SQL = """
WITH named AS (SELECT bronze_uri AS uri, COUNT(*) AS arquivos FROM file_ledger WHERE bronze_uri IS NOT NULL GROUP BY 1),
     objects AS (SELECT DISTINCT uri, split_part(regexp_extract(uri, '[^/]*$'), '__', 1) AS expected, sha256(content) AS found FROM archive_objects)
SELECT uri, 'alterado', expected, found, COALESCE(arquivos, 0) FROM objects LEFT JOIN named USING (uri) WHERE found <> expected
UNION ALL
SELECT uri, 'ausente', split_part(regexp_extract(uri, '[^/]*$'), '__', 1), NULL, arquivos FROM named ANTI JOIN objects USING (uri)
"""
