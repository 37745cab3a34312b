"""Loads of real files, and tables rebuilt from the raw archive."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from ledgerline.plans import objects
from ledgerline.plans.ingest import Loader
from ledgerline.plans.recovery import recover
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import LEDGER
from ledgerline.sources.objects import landed_objects
from ledgerline.sources.tables import TableFolder

HEADER = "venda_id_origem,data_venda,filial,produto,categoria,quantidade,valor_unitario\n"


def put(root, name, text, second):
    """Write a file made up for the test, landed at the given second of 2026."""
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    at = int(datetime(2026, 1, 1, tzinfo=timezone.utc).timestamp()) + second
    os.utime(path, ns=(at * 10**9 + 123_456_789,) * 2)


def test_every_file_is_loaded(spark, sf001, tmp_path):
    catalog = TableFolder(spark, sf001).catalog()
    item = catalog.orderBy("produto").where(~F.col("produto").contains(",") & ~F.col("categoria").contains(",")).first()
    sale = lambda key: f"{key},2026-01-01,X1,{item['produto']},{item['categoria']},2,1.50\n"
    root = str(tmp_path / "landed")
    put(root, "in/2026/01/01/VENDAS_X1_20260101_1.csv", HEADER + sale("a") + sale("b"), 1)
    put(root, "in/2026/01/01/deep/er/_VENDAS_X1 ção.txt", HEADER + sale("c") + "d\n", 2)
    put(root, "in/.hidden", HEADER + sale("a") + sale("b"), 3)
    put(root, "top", "", 4)

    found = {r["path"]: r for r in landed_objects(spark, root).collect()}
    assert found["s3a://in/.hidden"]["length"] == len((HEADER + sale("a") + sale("b")).encode())
    assert found["s3a://top"]["content"] == b""
    assert {r["modification_time"].microsecond for r in found.values()} == {123_000}

    wh = Warehouse.create(spark, str(tmp_path / "wh"), objects.write_base(spark.createDataFrame([], LEDGER), str(tmp_path / "base")))
    got = {r["path"]: (r["status"], r["validas"], r["rejeitadas"]) for r in objects.load_folder(wh, root, catalog).collect()}
    assert got == {
        "s3a://in/2026/01/01/VENDAS_X1_20260101_1.csv": ("ok", 2, 0), "s3a://in/2026/01/01/deep/er/_VENDAS_X1 ção.txt": ("ok", 1, 1),
        "s3a://in/.hidden": ("duplicado", 0, 0), "s3a://top": ("ok", 0, 0)}
    assert wh.snapshot().facts.count() == 3


def test_archive_gives_back_all_tables(spark, sf001, tmp_path):
    t = TableFolder(spark, sf001)
    wh = Warehouse.create(spark, str(tmp_path / "wh"), objects.write_base(spark.createDataFrame([], LEDGER), str(tmp_path / "base")))
    loader = Loader(wh, t.landing(), t.catalog())
    loader.run()
    rebuilt = recover(wh, landed_objects(spark, loader.archive_root), t.catalog(), str(tmp_path / "new")).warehouse
    before, after = wh.snapshot(), rebuilt.snapshot()
    assert before.facts.count() > 0
    assert_same(spark_rows(after.facts.drop("ingested_at")), spark_rows(before.facts.drop("ingested_at")))
    assert_same(spark_rows(after.rejects.drop("rejected_at")), spark_rows(before.rejects.drop("rejected_at")))
    assert_same(spark_rows(rebuilt.latest_gold()), spark_rows(wh.latest_gold()))
    counts = ["sha256", "file_id", "status", "linhas_total", "linhas_validas", "linhas_rejeitadas"]
    assert_same(spark_rows(after.ledger.select(counts)), spark_rows(before.ledger.select(counts)))
