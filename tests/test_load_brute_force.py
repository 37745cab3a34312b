"""The load's DataFrame jobs equal a row-by-row Python statement of the rules."""

import os

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from compare import assert_same, origins, rows, spark_rows
from ledgerline.plans import jobs

SCALES = ["sf0.001", "odd"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    load = bf.Load(_table(folder, "landing_files"), _table(folder, "file_ledger"),
                   _table(folder, "sale_facts"), _table(folder, "product_catalog"), origins(spark, folder))
    return folder, load


def test_csv_records(spark, case):
    folder, _ = case
    expected = []
    for r in _table(folder, "landing_files"):
        for linha, raw in bf.records(r["content"]) or []:
            expected.append((r["path"], r["modification_time"], linha, *[raw[f] for f in bf.FIELDS]))
    assert_same(spark_rows(jobs.csv_records(spark, folder)), rows(expected))


def test_classified_records(spark, case):
    folder, load = case
    expected = []
    for r in _table(folder, "landing_files"):
        name = bf.name_of(r["path"])
        recs = bf.records(r["content"]) or []
        for linha, raw, motivo, detalhe, _, _ in bf.classify(recs, load.origins[name], load.catalog):
            expected.append((r["path"], r["modification_time"], linha, load.origins[name], motivo, detalhe))
    assert_same(spark_rows(jobs.classified_records(spark, folder)), rows(expected))


def test_valid_sales(spark, case):
    folder, load = case
    cols = ["sha256", "linha_origem", "file_id", "origem", "filial", "categoria", "produto",
            "venda_id_origem", "data_venda", "quantidade", "valor_unitario", "valor_total"]
    expected = [tuple(v[c] for c in cols) for v in load.valid_sales()]
    assert_same(spark_rows(jobs.valid_sales(spark, folder)), rows(expected))


def test_rejected_rows(spark, case):
    folder, load = case
    assert_same(spark_rows(jobs.rejected_rows(spark, folder)), rows(load.rejected_rows()))


def test_cross_file_drops_and_inserts(spark, case):
    folder, load = case
    drops, inserts = load.drops_and_inserts()
    assert_same(spark_rows(jobs.cross_file_drops(spark, folder)), rows(drops))
    got = spark_rows(jobs.insert_if_absent(spark, folder).select("sha256", "linha_origem", "venda_id_origem"))
    assert_same(got, rows((v["sha256"], v["linha_origem"], v["venda_id_origem"]) for v in inserts))


def test_file_counts(spark, case):
    folder, load = case
    assert_same(spark_rows(jobs.file_counts(spark, folder)), rows(load.file_counts()))


def test_file_dedup(spark, case):
    folder, load = case
    expected = [(a["path"], a["mtime"], a["sha"], a["decisao"], a["file_id"]) for a in load.arrivals]
    assert_same(spark_rows(jobs.file_dedup(spark, folder)), rows(expected))


def test_gold_after_ingest(spark, case):
    folder, load = case
    _, inserts = load.drops_and_inserts()
    facts = _table(folder, "sale_facts") + inserts
    assert_same(spark_rows(jobs.gold_after_ingest(spark, folder)), rows(bf.gold(facts)))


def test_landing_sales_by_branch(spark, case):
    folder, whole = case
    load = bf.Load(_table(folder, "landing_files"), [], [], _table(folder, "product_catalog"), whole.origins)
    _, inserts = load.drops_and_inserts()
    expected = [(k, *v) for m, k, c, *v in [(g[0], g[1], g[2], *g[3:]) for g in bf.gold(inserts)] if m == "filial"]
    assert_same(spark_rows(jobs.landing_sales_by_branch_job(spark, folder)), rows(expected))


def test_in_file_duplicates(spark, case):
    folder, load = case
    expected = []
    for r in _table(folder, "landing_files"):
        name = bf.name_of(r["path"])
        recs = bf.records(r["content"]) or []
        for linha, raw, motivo, detalhe, _, winner in bf.classify(recs, load.origins[name], load.catalog):
            if motivo == "duplicado_no_arquivo":
                expected.append((r["path"], r["modification_time"], linha, load.origins[name], detalhe, winner))
    assert_same(spark_rows(jobs.in_file_duplicates(spark, folder)), rows(expected))
