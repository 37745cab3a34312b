"""Objects streamed from a landing folder: each put once, over restarts."""

import os

import pytest

from compare import spark_rows
from ledgerline.plans.ingest import OUTCOMES
from ledgerline.plans.objects import write_base
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import LEDGER
from ledgerline.sources.object_stream import LandedObjectReader
from ledgerline.sources.tables import TableFolder
from ledgerline.streaming.ingest import start_object_stream

HEADER = "venda_id_origem,data_venda,filial,produto,categoria,quantidade,valor_unitario\n"


def put(root, name, text, second):
    """Write a file made up for the test."""
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    os.utime(path, (second, second))


def test_every_put_is_loaded_once(spark, sf001, tmp_path):
    root = str(tmp_path / "landed")
    wh = Warehouse.create(spark, str(tmp_path / "wh"), write_base(spark.createDataFrame([], LEDGER), str(tmp_path / "base")))
    catalog = TableFolder(spark, sf001).catalog()
    run = lambda: start_object_stream(spark, wh, root, catalog).awaitTermination()
    run()  # nothing has landed yet
    put(root, "in/VENDAS_X1_1.csv", HEADER + "a\n", 1000)
    put(root, "in/_hidden", HEADER, 1000)
    run()
    run()
    put(root, "in/VENDAS_X1_1.csv", HEADER + "b\n", 1001)  # new bytes over an old path
    put(root, "in/late", "", 10)  # an older time than all before
    put(root, "in/copy", HEADER + "a\n", 1002)
    run()
    found = wh.table("outcomes", OUTCOMES).select("path", "status", "total")
    assert spark_rows(found) == spark_rows(spark.createDataFrame(
        [("s3a://in/VENDAS_X1_1.csv", "ok", 1), ("s3a://in/_hidden", "ok", 0), ("s3a://in/VENDAS_X1_1.csv", "ok", 1),
         ("s3a://in/late", "ok", 0), ("s3a://in/copy", "duplicado", 0)], found.schema))


@pytest.mark.parametrize("logged", [False, True])
def test_a_stop_while_listing_loses_nothing(tmp_path, logged):
    """The stream stops after it has listed an object, before or after it can use the entry."""
    root, log = str(tmp_path / "landed"), str(tmp_path / "log")
    put(root, "a", "x", 5)
    reader = LandedObjectReader(root, log, "s3a://")
    if logged:
        assert reader.latestOffset() == {"entry": 1}
    put(root, "b", "y", 4)
    again = LandedObjectReader(root, log, "s3a://")
    end = again.latestOffset()
    parts = again.partitions(again.initialOffset(), end)
    content = [c for p in parts for batch in again.read(p) for c in batch.column("content").to_pylist()]
    assert sorted(content) == [b"x", b"y"]
    assert again.latestOffset() == end and again.partitions(end, end) == []
