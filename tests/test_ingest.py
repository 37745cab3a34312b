"""The writing load: outcomes, stored tables, reruns, split batches, resume and streaming."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from compare import assert_same, origins, rows, spark_rows
from ledgerline.plans import jobs
from ledgerline.plans.ingest import OUTCOMES, SUMMARIES, Loader
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import LEDGER
from ledgerline.sources.tables import TableFolder
from ledgerline.streaming.ingest import start_ingest_stream

FACT_KEY = ["origem", "venda_id_origem", "file_id", "filial", "categoria", "produto", "data_venda",
            "quantidade", "valor_unitario", "valor_total", "linha_origem"]
LEDGER_FIXED = [f.name for f in LEDGER.fields if f.name not in ("received_at", "flow_run_id", "bronze_uri")]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _fresh(spark, folder):
    return Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"), folder)


def _state(wh):
    snap = wh.snapshot()
    return (
        spark_rows(snap.ledger.select(*LEDGER_FIXED)),
        spark_rows(snap.facts.select(*FACT_KEY)),
        spark_rows(snap.rejects.select("file_id", "linha_origem", "payload_raw", "motivo", "detalhe")),
        spark_rows(wh.latest_gold()),
    )


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    t = TableFolder(spark, sf001)
    wh = _fresh(spark, sf001)
    outcomes = Loader(wh, t.landing(), t.catalog()).run().outcomes
    return wh, spark_rows(outcomes)


def test_outcomes_match_rules(spark, loaded, sf001):
    _, got = loaded
    load = bf.Load(_table(sf001, "landing_files"), _table(sf001, "file_ledger"),
                   _table(sf001, "sale_facts"), _table(sf001, "product_catalog"), origins(spark, sf001))
    assert_same(got, rows(load.outcomes()))


def test_written_tables_equal_after_ingest_views(spark, loaded, sf001):
    wh, _ = loaded
    snap = wh.snapshot()
    assert_same(spark_rows(snap.facts.select(*FACT_KEY)), spark_rows(jobs.facts_after_ingest(spark, sf001)))
    cols = ["file_id", "linha_origem", "payload_raw", "motivo", "detalhe"]
    assert_same(spark_rows(snap.rejects.select(*cols)), spark_rows(jobs.rejects_after_ingest(spark, sf001)))
    assert_same(spark_rows(snap.ledger.select(*LEDGER_FIXED)),
                spark_rows(jobs.ledger_after_ingest(spark, sf001).select(*LEDGER_FIXED)))
    assert_same(spark_rows(wh.latest_gold()), spark_rows(jobs.gold_after_ingest(spark, sf001)))


def test_business_key_unique_after_load(loaded):
    wh, _ = loaded
    dup = wh.snapshot().facts.groupBy("origem", "venda_id_origem").count().where("count > 1")
    assert dup.count() == 0


def test_rerun_changes_nothing(spark, loaded, sf001):
    wh, _ = loaded
    before = _state(wh)
    t = TableFolder(spark, sf001)
    again = Loader(wh, t.landing(), t.catalog()).run().outcomes
    statuses = {r["status"] for r in again.select("status").distinct().collect()}
    assert statuses <= {"duplicado", "falha"}
    assert _state(wh) == before


def test_split_batches_give_same_tables(spark, loaded, sf001):
    wh_one, _ = loaded
    t = TableFolder(spark, sf001)
    landing = t.landing()
    times = sorted(r[0] for r in landing.select("modification_time").collect())
    cut = times[len(times) // 2]
    wh = _fresh(spark, sf001)
    Loader(wh, landing.where(F.col("modification_time") <= cut), t.catalog()).run()
    Loader(wh, landing.where(F.col("modification_time") > cut), t.catalog()).run()
    assert _state(wh) == _state(wh_one)


def test_resume_after_stop_converges(spark, loaded, sf001):
    wh_one, _ = loaded
    t = TableFolder(spark, sf001)
    wh = _fresh(spark, sf001)
    stopped = Loader(wh, t.landing(), t.catalog())
    stopped.prepare()
    stopped.register()
    stopped.archive()
    # Facts written but never committed must stay invisible.
    stopped.wh.write_part(wh.snapshot().facts.limit(3), "facts")
    Loader(wh, t.landing(), t.catalog()).run()
    assert _state(wh) == _state(wh_one)
    assert wh.commits(kinds=["load"])


@pytest.mark.parametrize("stop_after", ["facts", "outcomes"])
def test_leftovers_of_a_stopped_load_stay_invisible(spark, loaded, sf001, stop_after, monkeypatch):
    """A load of half the files stops after a write; the next one also has new files."""
    wh_one, _ = loaded
    t = TableFolder(spark, sf001)
    half = t.landing().where(F.xxhash64("path") % 2 == 0)
    wh = _fresh(spark, sf001)
    stopped = Loader(wh, half, t.catalog())
    stopped.prepare()
    stopped.register()
    stopped.archive()
    write = wh.write_part

    def write_then_stop(df, table):
        write(df, table)
        if table == stop_after:
            raise RuntimeError("stopped")

    monkeypatch.setattr(wh, "write_part", write_then_stop)
    with pytest.raises(RuntimeError, match="stopped"):
        stopped.load()
    monkeypatch.undo()
    Loader(wh, t.landing(), t.catalog()).run()
    assert _state(wh) == _state(wh_one)


def test_stop_before_refresh_leaves_nothing_behind(spark, loaded, sf001):
    wh_one, _ = loaded
    t = TableFolder(spark, sf001)
    wh = _fresh(spark, sf001)
    stopped = Loader(wh, t.landing(), t.catalog(), epoch="landing:0")
    for step in (stopped.prepare, stopped.register, stopped.archive, stopped.load):
        step()
    assert Loader(wh, t.landing(), t.catalog(), epoch="landing:0").run().load_commit is None
    assert_same(spark_rows(wh.latest_gold()), spark_rows(wh_one.latest_gold()))
    assert wh.table("summaries", SUMMARIES).count() == t.landing().count()


@pytest.mark.parametrize("folder", [False, True])
def test_stream_equals_batch(spark, loaded, sf001, folder, tmp_path):
    wh_one, batch_outcomes = loaded
    t = TableFolder(spark, sf001)
    wh = _fresh(spark, sf001)
    path = os.path.join(sf001, "landing_files.parquet")
    if folder:
        path = str(tmp_path / "landing_files.parquet")
        t.landing().repartition(3).write.parquet(path)
    # A restart from the same checkpoint finds nothing new and writes nothing.
    for _ in range(2):
        start_ingest_stream(spark, wh, path, t.catalog()).awaitTermination()
        assert_same(spark_rows(wh.table("outcomes", OUTCOMES)), batch_outcomes)
        assert _state(wh) == _state(wh_one)


def test_archive_objects_hold_the_bytes(spark, sf001):
    import hashlib

    from ledgerline.plans.archive import read_archive_object

    t = TableFolder(spark, sf001)
    wh = _fresh(spark, sf001)
    loader = Loader(wh, t.landing(), t.catalog())
    loader.prepare()
    loader.register()
    written = loader.archive().collect()
    assert written
    for r in written:
        key = r["bronze_uri"].split("/", 3)[3]
        data = read_archive_object(loader.archive_root, key)
        assert hashlib.sha256(data).hexdigest() == r["sha256"]
        assert len(data) == r["size_bytes"]


def test_archive_uri_recorded_on_closed_ledger_rows(spark, sf001):
    from ledgerline.plans import runs

    archived = runs.archive_raw_files(spark, sf001)
    assert archived.count() > 0
    t = TableFolder(spark, sf001)
    wh = _fresh(spark, sf001)
    loader = Loader(wh, t.landing(), t.catalog())
    loader.run()
    uris = {r["sha256"]: r["bronze_uri"] for r in loader.archived.collect()}
    ledger = {r["sha256"]: r for r in wh.snapshot().ledger.collect()}
    for sha, uri in uris.items():
        row = ledger[sha]
        if row["status"] == "concluido":
            assert row["bronze_uri"] == uri
