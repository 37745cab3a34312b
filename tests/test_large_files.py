"""Files parsed in chunks give the records that they give as a whole."""

import hashlib
import os
import random

import pytest

from compare import assert_same, spark_rows
from ledgerline.plans.ingest import OUTCOMES, Loader
from ledgerline.plans.large import LargeFileLoader
from ledgerline.plans.objects import write_base
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import LEDGER
from ledgerline.sources import large_files
from ledgerline.sources.csv_records import parse_records
from ledgerline.sources.tables import TableFolder


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    """Small files made up of what matters to the parser, with and without a header that fits."""
    pick, folder = random.Random(6), tmp_path_factory.mktemp("large")
    parts = ['"', '""', ",", "\n", "\r\n", "\r", "a", "é", " ", '"x, y"', '"two\nlines"', "1,2,3\n"]
    header = "produto,venda_id_origem,x,quantidade\n"
    texts = ["", "\ufeff" + header + "a,b\n", "\n\n" + header + "\n\nc,d", header + '"open, to\nthe end\n1,2\n' * 3, "no line end"]
    texts += [pick.choice([header, "", "\ufeff" + header]) + "".join(pick.choices(parts, k=pick.randint(1, 120))) for _ in range(120)]
    rows = []
    for i, data in enumerate([*(t.encode() for t in texts), header.encode() + b"\xe9\n"]):
        path = str(folder / str(i))
        with open(path, "wb") as out:
            out.write(data)
        rows.append((path, str(i), bytearray(data)))
    return spark.createDataFrame(rows, "location string, name string, content binary").repartition(4).cache()


@pytest.mark.parametrize("chunk_bytes", [1, 7, 40, 1 << 20])
def test_chunks_give_the_same_records(files, chunk_bytes, monkeypatch):
    whole = parse_records(files, keep=("name",))
    found = large_files.fingerprint_files(files.select("location", "name"))
    assert {(r.name, r.sha256, r.size_bytes) for r in found.collect()} == {
        (r.name, hashlib.sha256(r.content).hexdigest(), len(r.content)) for r in files.collect()}
    monkeypatch.setattr(large_files, "PIECE_BYTES", 10)
    assert_same(spark_rows(large_files.parse_large_files(found, ("name",), chunk_bytes)), spark_rows(whole))


def test_a_load_by_location_equals_one_by_content(spark, sf001, tmp_path):
    t = TableFolder(spark, sf001)
    rows = t.landing().orderBy("modification_time", "path").limit(5).collect()
    places = []
    for i, r in enumerate(rows):
        places.append((r.path, r.modification_time, str(tmp_path / f"object{i}")))
        with open(places[-1][2], "wb") as out:
            out.write(r.content)
    base = write_base(spark.createDataFrame([], LEDGER), str(tmp_path / "base"))
    by_content = Loader(Warehouse.create(spark, str(tmp_path / "one"), base), spark.createDataFrame(rows, t.landing().schema), t.catalog())
    by_place = LargeFileLoader(Warehouse.create(spark, str(tmp_path / "two"), base),
                               spark.createDataFrame(places, "path string, modification_time timestamp, location string"), t.catalog())
    for loader in (by_content, by_place):
        loader.run()
    for read in (lambda l: l.wh.table("outcomes", OUTCOMES), lambda l: l.wh.snapshot().facts.drop("ingested_at"),
                 lambda l: l.wh.snapshot().rejects.drop("rejected_at"), lambda l: l.archived.select("sha256", "size_bytes")):
        assert_same(spark_rows(read(by_place)), spark_rows(read(by_content)))
    for r in by_place.archived.collect():
        with open(os.path.join(by_place.archive_root, r.bronze_uri.split("/", 3)[3]), "rb") as copy:
            assert hashlib.sha256(copy.read()).hexdigest() == r.sha256
