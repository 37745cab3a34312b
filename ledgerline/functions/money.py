"""Exact-decimal measures shared by the indicator tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY_REVENUE, MONEY_TICKET


def revenue(total: Column = None) -> Column:
    """Sum of line totals as decimal(16,2)."""
    total = total if total is not None else F.col("valor_total")
    return F.sum(total).cast(MONEY_REVENUE)


def ticket(revenue_col: Column, count_col: Column) -> Column:
    """Revenue divided by the sale count exactly, rounded half-up to cents; 0 with no sales.

    The division is done on decimals (not doubles), so rounding happens once.
    """
    exact = revenue_col.cast(MONEY_REVENUE) / count_col.cast("decimal(20,0)")
    return F.when(count_col == 0, F.lit(0).cast(MONEY_TICKET)).otherwise(
        F.round(exact, 2).cast(MONEY_TICKET)
    )


def measures(total: Column = None):
    """Aggregate expressions for revenue and sale count (rows, not units)."""
    return [revenue(total).alias("faturamento"), F.count(F.lit(1)).alias("quantidade_vendas")]
