"""Record cleaning, typing and the ordered validation rules.

A record gets one reason only, the first rule it fails:

1. empty id                          -> venda_id_origem_ausente (detail NULL)
2. sale date not a real Y-M-D date   -> data_venda_invalida
3. quantity not an integer > 0       -> quantidade_invalida
4. price not a decimal > 0, or a total that cannot be stored exactly
                                     -> valor_unitario_invalido
5. (product, category) not a catalog pair
                                     -> produto_invalido_ou_incompativel
6. its (origem, id) already on an earlier row of the same file that passed 1-5
                                     -> duplicado_no_arquivo

A row that fails a rule never claims its id, so a later valid row with the same
id is kept.  The detail of rules 2-4 is the raw cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import parsing
from ledgerline.functions.text import clean_cell
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.schemas import (
    REASON_BAD_DATE,
    REASON_BAD_PRICE,
    REASON_BAD_PRODUCT,
    REASON_BAD_QUANTITY,
    REASON_IN_FILE_DUPLICATE,
    REASON_MISSING_ID,
    SALE_FIELDS,
)


def clean_fields(records: DataFrame) -> DataFrame:
    """Replace each of the seven raw cells by its cleaned text."""
    return records.withColumns({f: clean_cell(F.col(f)) for f in SALE_FIELDS})


def reject_payload() -> Column:
    """Seven raw cells in canonical order, comma-joined, unquoted; NULL cells as ''."""
    return F.concat_ws(",", *[F.coalesce(F.col(f), F.lit("")) for f in SALE_FIELDS])


def _compiled_apart(column: Column) -> Column:
    """``column``, from a projection that Spark compiles by itself.

    Spark joins the projections of a stage into one method, and the JVM only interprets a method as
    long as that of all typing and rules.  A projection with a lambda is not joined to others.
    """
    return F.get(F.transform(F.array(column), lambda value: value), F.lit(0))


def _typed(records: DataFrame) -> DataFrame:
    """Add cleaned cells (prefix c_) and typed values to raw records."""
    df = records.withColumns({f"c_{f}": clean_cell(F.col(f)) for f in SALE_FIELDS})
    exact = parsing.exact_price(F.col("c_valor_unitario"))
    return df.withColumns({
        "t_data_venda": _compiled_apart(parsing.sale_date(F.col("c_data_venda"))),
        "t_quantidade": parsing.quantity(F.col("c_quantidade")),
        "t_preco_exato": exact,
        "t_valor_unitario": parsing.stored_price(F.col("c_valor_unitario")),
    }).withColumn(
        "t_valor_total", parsing.line_total(F.col("t_quantidade"), F.col("t_preco_exato"))
    )


def with_catalog(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``categoria_catalogo`` (catalog category of the cleaned product) and
    ``no_catalogo`` (cleaned pair is exactly a catalog pair).

    The catalog is a fixed dimension keyed by product; it is broadcast after a
    size check, otherwise joined by shuffle.
    """
    dim = broadcast_if_small(
        catalog.select(F.col("produto").alias("_cat_produto"), F.col("categoria").alias("categoria_catalogo"))
    )
    joined = records.join(dim, F.col("c_produto") == F.col("_cat_produto"), "left").drop("_cat_produto")
    return joined.withColumn(
        "no_catalogo", F.coalesce(F.col("categoria_catalogo") == F.col("c_categoria"), F.lit(False))
    )


def _reason(motivo: str, detalhe: Column) -> Column:
    return F.struct(F.lit(motivo).alias("m"), detalhe.cast("string").alias("d"))


def _rule_reason() -> Column:
    """First failing rule among 1-5 as struct(m, d), or NULL when all pass."""
    price_ok = F.col("t_valor_unitario").isNotNull() & F.col("t_valor_total").isNotNull() & (
        F.col("t_quantidade").cast("decimal(10,0)") * F.col("t_valor_unitario")
        == parsing.exact_line_total(F.col("t_quantidade"), F.col("t_preco_exato"))
    )
    pair = F.concat(F.col("c_produto"), F.lit("/"), F.col("c_categoria"))
    return (
        F.when(F.col("c_venda_id_origem") == "", _reason(REASON_MISSING_ID, F.lit(None)))
        .when(F.col("t_data_venda").isNull(), _reason(REASON_BAD_DATE, F.col("data_venda")))
        .when(F.col("t_quantidade").isNull(), _reason(REASON_BAD_QUANTITY, F.col("quantidade")))
        .when(~price_ok, _reason(REASON_BAD_PRICE, F.col("valor_unitario")))
        .when(~F.col("no_catalogo"), _reason(REASON_BAD_PRODUCT, pair))
    )


def classify(records: DataFrame, catalog: DataFrame, arrival_keys=("path", "modification_time"), tasks: int = None) -> DataFrame:
    """Apply the six ordered rules to raw records.

    ``records`` holds the raw cells, ``linha_origem``, ``origem`` and the
    ``arrival_keys`` that identify one file arrival.  Adds cleaned cells
    (``c_*``), typed values (``t_*``), catalog columns, ``motivo`` and
    ``detalhe``.  In-file duplicates are found with a window per
    (arrival, origem, id); such a group never spans more than one file.
    ``_copia`` marks a record identical to the previous one of its window
    (an exact copy of a landing row read twice).  ``tasks`` says into how many
    tasks the records are dealt for it; by default that is left to Spark.
    """
    typed = with_catalog(_typed(records), catalog)
    ruled = typed.withColumn("_rule", _compiled_apart(_rule_reason()))
    passing = F.col("_rule").isNull()
    # One window spec (partition and order) serves both the first valid row of
    # each key and the detection of exact copies of a record, so there is a
    # single shuffle and a single sort.
    # Records without an id repeat none, so each is a group of its own, however many a file has.
    ruled = ruled.withColumn("_sem_id", F.when(F.col("c_venda_id_origem") == "", F.col("linha_origem")))
    keys = [*arrival_keys, "origem", "c_venda_id_origem", "_sem_id"]
    if tasks:
        ruled = ruled.repartition(tasks, *keys)
    by_key = Window.partitionBy(*keys).orderBy("linha_origem")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_valid = F.min(F.when(passing, F.col("linha_origem"))).over(whole)
    with_first = ruled.withColumns({
        "linha_vencedora": F.when(passing, first_valid),
        "_copia": F.coalesce(F.lag("linha_origem").over(by_key) == F.col("linha_origem"), F.lit(False)),
    })
    is_dup = passing & (F.col("linha_origem") > F.col("linha_vencedora"))
    return with_first.select(
        "*",
        F.when(is_dup, F.lit(REASON_IN_FILE_DUPLICATE)).otherwise(F.col("_rule.m")).alias("motivo"),
        F.when(is_dup, F.col("c_venda_id_origem")).otherwise(F.col("_rule.d")).alias("detalhe"),
    ).drop("_rule", "_sem_id")
