"""Indicator tables: overall KPIs and revenue marts by branch, category and product.

Measures: revenue = sum(valor_total) as decimal(16,2); sale count = rows (not
units); average ticket = revenue / count computed exactly and rounded half-up
to cents once.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import measures, ticket
from ledgerline.schemas import MONEY_REVENUE

GOLD_COLUMNS = ["mart", "chave", "categoria", "faturamento", "quantidade_vendas", "ticket_medio"]


def kpis(facts: DataFrame) -> DataFrame:
    """Exactly one row (id 1) over all facts; (1, 0.00, 0, 0.00) with no facts."""
    agg = facts.agg(
        F.coalesce(F.sum("valor_total"), F.lit(0)).cast(MONEY_REVENUE).alias("faturamento_total"),
        F.count(F.lit(1)).alias("quantidade_vendas"),
    )
    return agg.select(
        F.lit(1).alias("id"),
        "faturamento_total",
        "quantidade_vendas",
        ticket(F.col("faturamento_total"), F.col("quantidade_vendas")).alias("ticket_medio"),
    )


def _mart(facts: DataFrame, *keys: str) -> DataFrame:
    agg = facts.groupBy(*keys).agg(*measures())
    return agg.withColumn("ticket_medio", ticket(F.col("faturamento"), F.col("quantidade_vendas")))


def sales_by_branch(facts: DataFrame) -> DataFrame:
    """Measures per branch as written in the rows ('' is its own branch)."""
    return _mart(facts, "filial")


def sales_by_category(facts: DataFrame) -> DataFrame:
    """Measures per product category."""
    return _mart(facts, "categoria")


def sales_by_product(facts: DataFrame) -> DataFrame:
    """Measures per (product, category)."""
    return _mart(facts, "produto", "categoria")


def base_aggregate(facts: DataFrame) -> DataFrame:
    """Revenue and sale count per (branch, category, product): the partial sums
    every indicator rolls up from.  The base of new facts can be added to a stored
    base exactly, and that of withdrawn facts taken off."""
    return facts.groupBy("filial", "categoria", "produto").agg(
        F.sum("valor_total").cast("decimal(38,2)").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )


def merge_bases(*bases: DataFrame) -> DataFrame:
    """Sum several base aggregates into one; groups without sales are left out."""
    out = bases[0]
    for b in bases[1:]:
        out = out.unionByName(b)
    return out.groupBy("filial", "categoria", "produto").agg(
        F.sum("_rev").cast("decimal(38,2)").alias("_rev"), F.sum("_n").cast("bigint").alias("_n")
    ).where("_n > 0")


def negative_base(base: DataFrame) -> DataFrame:
    """What takes a base aggregate off when it is merged."""
    return base.withColumns({"_rev": (-F.col("_rev")).cast("decimal(38,2)"), "_n": -F.col("_n")})


def gold(facts: DataFrame) -> DataFrame:
    """All four indicator tables in one long table (mart, chave, categoria, ...).

    The facts are scanned once: a partial aggregate by (branch, category,
    product) is shuffled, and the three marts and the overall row are rolled
    up from that small aggregate with grouping sets.
    """
    return gold_from_base(base_aggregate(facts))


def gold_from_base(base: DataFrame) -> DataFrame:
    """Roll the base aggregate up into the overall row and the three marts.

    A zero row keeps the overall row present when there are no facts; the
    plan stays linear, so nothing upstream is computed twice.
    """
    rolled = base.groupingSets(
        [["filial"], ["categoria"], ["produto", "categoria"], []],
        "filial", "categoria", "produto",
    ).agg(
        F.sum("_rev").alias("_rev"),
        F.sum("_n").alias("_n"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits, most significant first: filial, categoria, produto.
    gid = F.col("_gid")
    marts = rolled.select(
        F.when(gid == 3, F.lit("filial")).when(gid == 5, F.lit("categoria"))
        .when(gid == 4, F.lit("produto")).otherwise(F.lit("geral")).alias("mart"),
        F.when(gid == 3, F.col("filial")).when(gid == 5, F.col("categoria"))
        .when(gid == 4, F.col("produto")).otherwise(F.lit("")).alias("chave"),
        F.when(gid == 4, F.col("categoria")).alias("categoria"),
        "_rev",
        "_n",
    )
    zero = base.sparkSession.createDataFrame(
        [("geral", "", None, Decimal(0), 0)], "mart string, chave string, categoria string, _rev decimal(38,2), _n bigint"
    )
    total = marts.unionByName(zero).groupBy("mart", "chave", "categoria").agg(
        F.sum("_rev").cast(MONEY_REVENUE).alias("faturamento"),
        F.sum("_n").cast("bigint").alias("quantidade_vendas"),
    )
    return total.withColumn("ticket_medio", ticket(F.col("faturamento"), F.col("quantidade_vendas")))


def changes(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose revenue or sale count differs between two versions of the indicator tables."""
    old = stored.select(F.col("mart").alias("_mart"), F.col("chave").alias("_chave"), F.col("categoria").alias("_categoria"),
                        F.col("faturamento").alias("faturamento_gravado"), F.col("quantidade_vendas").alias("quantidade_gravada"))
    same_row = (F.col("mart") == F.col("_mart")) & (F.col("chave") == F.col("_chave")) & F.col("categoria").eqNullSafe(F.col("_categoria"))
    same = F.col("faturamento_gravado").eqNullSafe(F.col("faturamento")) & F.col("quantidade_gravada").eqNullSafe(F.col("quantidade_vendas"))
    return right.join(old, same_row, "full").where(~same).select(
        F.coalesce("mart", "_mart").alias("mart"), F.coalesce("chave", "_chave").alias("chave"),
        F.coalesce("categoria", "_categoria").alias("categoria"), "faturamento_gravado", "quantidade_gravada",
        "faturamento", "quantidade_vendas", "ticket_medio")


def revenue_rankings(facts: DataFrame) -> DataFrame:
    """Each mart ranked by revenue (1 = highest, no gaps; ties to the smaller key)."""
    marts = gold(facts).where(F.col("mart") != "geral")
    w = Window.partitionBy("mart").orderBy(F.desc("faturamento"), F.asc("chave"))
    return marts.select(
        "mart", "chave", "faturamento", "quantidade_vendas",
        F.row_number().over(w).cast("int").alias("posicao"),
    )


def mart_reconciliation(facts: DataFrame) -> DataFrame:
    """Check that each mart sums to the overall indicators (three rows)."""
    g = gold(facts)

    def total(col: str, mart: str):
        return F.sum(F.when(F.col("mart") == mart, F.col(col)))

    sums = g.agg(
        *[total("faturamento", m).alias(f"f_{m}") for m in ("filial", "categoria", "produto", "geral")],
        *[total("quantidade_vendas", m).alias(f"n_{m}") for m in ("filial", "categoria", "produto", "geral")],
    )
    rows = sums.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(m).alias("mart"),
                F.coalesce(F.col(f"f_{m}"), F.lit(0)).cast("decimal(18,2)").alias("faturamento"),
                F.coalesce(F.col(f"n_{m}"), F.lit(0)).cast("bigint").alias("quantidade_vendas"),
                F.col("f_geral").cast(MONEY_REVENUE).alias("kpi_faturamento"),
                F.col("n_geral").cast("bigint").alias("kpi_quantidade"),
            )
            for m in ("filial", "categoria", "produto")
        ]))
    )
    return rows.withColumn(
        "confere",
        (F.col("faturamento") == F.col("kpi_faturamento")) & (F.col("quantidade_vendas") == F.col("kpi_quantidade")),
    )


# DuckDB statements over the stored tables stating what the marts return; the
# tests compare the DataFrame results with them.  The ticket is computed in
# integer cents (half-up) because DuckDB divides decimals in floating point.
_TICKET_SQL = (
    "CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE "
    "((2 * CAST(SUM(valor_total) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))) * 0.01 END "
    "AS DECIMAL(14,2))"
)
_MEASURES_SQL = (
    "CAST(SUM(valor_total) AS DECIMAL(16,2)) AS faturamento, COUNT(*) AS quantidade_vendas, "
    + _TICKET_SQL + " AS ticket_medio"
)

KPIS_SQL = (
    "SELECT 1 AS id, CAST(COALESCE(SUM(valor_total), 0) AS DECIMAL(16,2)) AS faturamento_total, "
    "COUNT(*) AS quantidade_vendas, " + _TICKET_SQL + " AS ticket_medio FROM sale_facts"
)
SALES_BY_BRANCH_SQL = f"SELECT filial, {_MEASURES_SQL} FROM sale_facts GROUP BY filial"
SALES_BY_CATEGORY_SQL = f"SELECT categoria, {_MEASURES_SQL} FROM sale_facts GROUP BY categoria"
SALES_BY_PRODUCT_SQL = f"SELECT produto, categoria, {_MEASURES_SQL} FROM sale_facts GROUP BY produto, categoria"
GOLD_REFRESH_SQL = f"""
SELECT 'geral' AS mart, '' AS chave, CAST(NULL AS VARCHAR) AS categoria,
       CAST(COALESCE(SUM(valor_total), 0) AS DECIMAL(16,2)) AS faturamento,
       COUNT(*) AS quantidade_vendas, {_TICKET_SQL} AS ticket_medio
FROM sale_facts
UNION ALL
SELECT 'filial', filial, NULL, {_MEASURES_SQL} FROM sale_facts GROUP BY filial
UNION ALL
SELECT 'categoria', categoria, NULL, {_MEASURES_SQL} FROM sale_facts GROUP BY categoria
UNION ALL
SELECT 'produto', produto, categoria, {_MEASURES_SQL} FROM sale_facts GROUP BY produto, categoria
"""
REVENUE_RANKINGS_SQL = """
WITH m AS (
  SELECT 'filial' AS mart, filial AS chave, CAST(SUM(valor_total) AS DECIMAL(16,2)) AS faturamento,
         COUNT(*) AS quantidade_vendas FROM sale_facts GROUP BY filial
  UNION ALL
  SELECT 'categoria', categoria, CAST(SUM(valor_total) AS DECIMAL(16,2)), COUNT(*)
  FROM sale_facts GROUP BY categoria
  UNION ALL
  SELECT 'produto', produto, CAST(SUM(valor_total) AS DECIMAL(16,2)), COUNT(*)
  FROM sale_facts GROUP BY produto, categoria
)
SELECT mart, chave, faturamento, quantidade_vendas,
       CAST(row_number() OVER (PARTITION BY mart ORDER BY faturamento DESC, chave) AS INTEGER) AS posicao
FROM m
"""
MART_RECONCILIATION_SQL = """
WITH k AS (SELECT CAST(COALESCE(SUM(valor_total), 0) AS DECIMAL(16,2)) AS f, COUNT(*) AS n FROM sale_facts),
     m AS (
  SELECT 'filial' AS mart, SUM(f) AS f, SUM(n) AS n FROM
    (SELECT SUM(valor_total) f, COUNT(*) n FROM sale_facts GROUP BY filial)
  UNION ALL
  SELECT 'categoria', SUM(f), SUM(n) FROM (SELECT SUM(valor_total) f, COUNT(*) n FROM sale_facts GROUP BY categoria)
  UNION ALL
  SELECT 'produto', SUM(f), SUM(n) FROM
    (SELECT SUM(valor_total) f, COUNT(*) n FROM sale_facts GROUP BY produto, categoria)
)
SELECT m.mart, CAST(COALESCE(m.f, 0) AS DECIMAL(18,2)) AS faturamento,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS quantidade_vendas,
       k.f AS kpi_faturamento, k.n AS kpi_quantidade,
       COALESCE(m.f, 0) = k.f AND COALESCE(m.n, 0) = k.n AS confere
FROM m, k
"""
