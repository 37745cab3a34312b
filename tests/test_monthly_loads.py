"""Loads in several parts, loads for a named sender, rebuilt marts and product suggestions."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from ledgerline.operators import insights, marts
from ledgerline.plans import jobs, runs
from ledgerline.plans.ingest import Loader
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import TableFolder


@pytest.fixture(scope="module")
def monthly(spark, sf001):
    return runs.load_by_month(spark, sf001)


def test_months_give_the_tables_of_one_load(spark, sf001, monthly):
    assert_same(spark_rows(monthly.latest_gold()), spark_rows(jobs.gold_after_ingest(spark, sf001)))
    cols = ["sha256", "status", "linhas_total", "linhas_validas", "linhas_rejeitadas"]
    assert_same(spark_rows(monthly.snapshot().ledger.select(cols)), spark_rows(jobs.ledger_after_ingest(spark, sf001).select(cols)))


def test_every_arrival_has_one_summary_and_one_outcome(spark, sf001):
    arrivals = spark_rows(TableFolder(spark, sf001).landing().select("path", "modification_time"))
    assert spark_rows(runs.summary_history(spark, sf001).select("path", "modification_time")) == arrivals
    swept = runs.load_missed_files(spark, sf001)
    assert spark_rows(swept.select("path", "modification_time")) == arrivals
    known = {r["sha256"] for r in swept.where("status <> 'duplicado'").collect()}
    assert len(known) == swept.where("status <> 'duplicado'").count()


def test_named_sender(spark, sf001):
    """No stored key blocks a sender that has sent nothing before."""
    got = runs.ingest_origin_override(spark, sf001, origem="HQ")
    valid = jobs.valid_sales(spark, sf001)
    assert got.agg(F.sum("fatos")).first()[0] == valid.select("venda_id_origem").distinct().count()
    names = {r["sha256"]: r["origem"] for r in jobs.ledger_after_ingest(spark, sf001).collect()}
    for r in got.collect():
        assert r["archive_key"].startswith(f"ingest_date=2027-01-01/origem=HQ/{r['sha256']}__")
        assert r["origem_registro"] == names[r["sha256"]]


def test_rebuild_mends_spoilt_marts(spark, sf001):
    t = TableFolder(spark, sf001)
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"), sf001)
    loader = Loader(wh, t.landing(), t.catalog())
    one = t.facts().orderBy("venda_sk").limit(1)
    loader.publish_gold(marts.base_aggregate(t.facts().union(one)))
    changed = loader.rebuild_gold().collect()
    assert sorted(r["mart"] for r in changed) == ["categoria", "filial", "geral", "produto"]
    assert {r["quantidade_gravada"] - r["quantidade_vendas"] for r in changed} == {1}
    assert_same(spark_rows(wh.latest_gold()), spark_rows(marts.gold(t.facts())))
    assert loader.rebuild_gold().count() == 0


def test_suggested_products(spark):
    catalog = spark.createDataFrame([("Café  Forte", "Bebidas"), ("Pão", "Padaria"), ("PAO", "Outros")], "produto string, categoria string")
    schema = ("sha256 string, linha_origem int, motivo string, c_produto string, c_categoria string, "
              "t_quantidade int, t_valor_unitario decimal(12,2)")
    wrong = "produto_invalido_ou_incompativel"
    price = Decimal("2.50")
    rows = [("a", 1, wrong, "CAFE forte", "Bebidas", 3, price), ("a", 2, wrong, "pão", "Padaria", 1, price),
            ("a", 3, wrong, "", "", 1, price), ("a", 4, None, "CAFE forte", "Bebidas", 1, price)]
    got = insights.suggest_products(spark.createDataFrame(rows, schema), catalog).collect()
    assert [tuple(r) for r in got] == [("a", 1, "CAFE forte", "Bebidas", "Café  Forte", "Bebidas", Decimal("7.50"))]


def test_no_cache_outlives_a_job(spark, sf001):
    spark.catalog.clearCache()
    result = jobs.file_counts(spark, sf001)
    result.collect()
    del result
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
