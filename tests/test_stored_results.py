"""What the writing loads store, on tables with repeated rows, against plain Python."""

import hashlib
import os
import urllib.parse
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from compare import assert_same, origins, rows, spark_rows
from ledgerline.plans import jobs, runs
from ledgerline.plans.ingest import SUMMARIES, Loader
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import TableFolder

BUCKET = "s3://arquivo-bruto/"


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def folder(data_dir):
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def load(spark, folder):
    return bf.Load(table(folder, "landing_files"), table(folder, "file_ledger"), table(folder, "sale_facts"),
                   table(folder, "product_catalog"), origins(spark, folder))


def stored_by_content(folder, load):
    """sha256, status, counts, facts, revenue and rejects of every content after a load."""
    ledger = {r["sha256"]: (r["file_id"], r["status"], r["linhas_total"], r["linhas_validas"], r["linhas_rejeitadas"])
              for r in table(folder, "file_ledger")}
    ledger |= {c[0]: c[1:] for c in load.file_counts()}
    facts, revenue = Counter(), defaultdict(Decimal)
    for f in [*table(folder, "sale_facts"), *load.drops_and_inserts()[1]]:
        facts[f["file_id"]] += 1
        revenue[f["file_id"]] += f["valor_total"]
    rejects = Counter([r["file_id"] for r in table(folder, "sale_rejects")] + [r[2] for r in load.rejected_rows()])
    return {sha: (*entry[1:], facts[entry[0]], revenue[entry[0]], rejects[entry[0]]) for sha, entry in ledger.items()}


def test_one_object_for_each_archived_content(spark, folder, load):
    found = runs.archive_raw_files(spark, folder).collect()
    assert len(found) == len({r.bronze_uri for r in found})
    assert {(r.sha256, r.size_bytes) for r in found} == {(sha, len(a["content"])) for sha, a in load.processed.items()}


def test_overlapping_loads_end_like_one(spark, folder, load):
    finished = {c[0] for c in load.file_counts() if c[2] == "concluido"}
    expected = [(sha, *stored, int(sha in finished)) for sha, stored in stored_by_content(folder, load).items()]
    assert_same(spark_rows(runs.overlapping_loads(spark, folder)), rows(expected))


def test_sender_named_by_the_caller(spark, folder, load):
    named = bf.Load(table(folder, "landing_files"), table(folder, "file_ledger"), table(folder, "sale_facts"),
                    table(folder, "product_catalog"), dict.fromkeys(load.origins, "MATRIZ"))
    facts, revenue = Counter(), defaultdict(Decimal)
    for f in named.drops_and_inserts()[1]:
        facts[f["sha256"]] += 1
        revenue[f["sha256"]] += f["valor_total"]
    registered = {r["sha256"]: r["origem"] for r in table(folder, "file_ledger")}
    expected = []
    for sha, _, status, _, valid, _ in named.file_counts():
        name = bf.name_of(named.processed[sha]["path"])
        expected.append((sha, registered.get(sha, load.origins[name]), f"ingest_date=2027-01-01/origem=MATRIZ/{sha}__{name}",
                         status, valid, facts[sha], revenue[sha]))
    assert_same(spark_rows(runs.ingest_origin_override(spark, folder)), rows(expected))


def test_summaries_survive_a_stop_and_a_rebuild_of_the_marts(spark, folder, load, tmp_path):
    t = TableFolder(spark, folder)
    wh = Warehouse.create(spark, str(tmp_path), folder)
    stopped = Loader(wh, t.landing(), t.catalog())
    for step in (stopped.prepare, stopped.register, stopped.archive, stopped.load):
        step()
    Loader(wh, t.landing(), t.catalog()).rebuild_gold()
    Loader(wh, t.landing().limit(0), t.catalog()).run()
    found = wh.table("summaries", SUMMARIES).select("path", "modification_time", "file_id", "duplicado", "validas", "rejeitadas")
    expected = [(o[0], o[1], o[4], o[3] == "duplicado", o[5] or 0, o[6] or 0) for o in load.outcomes()]
    assert_same(spark_rows(found), rows(expected))


def test_registration_archive_names_and_broken_text(spark, folder, load):
    new = {sha: a for sha, a in load.processed.items() if a["decisao"] == "novo"}
    found = jobs.ledger_registration(spark, folder).select("sha256", "file_id", "original_name", "origem", "size_bytes", "status")
    names = {sha: bf.name_of(a["path"]) for sha, a in load.processed.items()}
    assert_same(spark_rows(found), rows((sha, a["file_id"], names[sha], load.origins[names[sha]], len(a["content"]), "processando")
                                        for sha, a in new.items()))
    paths = jobs.archive_paths(spark, folder).select("sha256", "original_name", "origem", F.regexp_replace("bronze_uri", "=[0-9-]+/", "=D/"))
    assert_same(spark_rows(paths), rows(
        (sha, name, load.origins[name], f"{BUCKET}ingest_date=D/origem={load.origins[name]}/{sha}__{name}") for sha, name in names.items()))
    broken = [(r["path"], r["modification_time"], bf.name_of(r["path"]), hashlib.sha256(r["content"]).hexdigest())
              for r in table(folder, "landing_files") if r["content"].decode(errors="ignore").encode() != r["content"]]
    assert_same(spark_rows(jobs.invalid_utf8_files(spark, folder)), rows(broken))


def expected_events(folder):
    import json

    events = []
    for notice in table(folder, "arrival_notices"):
        try:
            records = json.loads(notice["body"]).get("Records") or []
        except ValueError:
            continue
        for i, record in enumerate(records):
            bucket = ((record.get("s3") or {}).get("bucket") or {}).get("name")
            entry = (record.get("s3") or {}).get("object") or {}
            if bucket and entry.get("key"):
                events.append((notice["delivery_id"], notice["received_at"], i, bucket, entry["key"],
                               urllib.parse.unquote_plus(entry["key"]), entry.get("eTag")))
    return events


def test_arrival_events_and_their_load(spark, folder, load):
    events = expected_events(folder)
    columns = ["delivery_id", "received_at", "record_index", "bucket", "raw_key", "key", "object_id"]
    assert_same(spark_rows(jobs.arrival_events_job(spark, folder).select(columns)), rows(events))
    assert_same(spark_rows(runs.notice_stream_events(spark, folder).select(columns)), rows(events))
    landed = Counter(r["path"] for r in table(folder, "landing_files"))
    targets = {f"s3a://{e[3]}/{e[5]}" for e in events}
    found = runs.notice_ingest(spark, folder).select("path", "chegadas", (F.col("status") == "ausente").alias("ausente"))
    assert_same(spark_rows(found), rows((p, landed[p], not landed[p]) for p in targets))


def test_category_of_each_written_product(spark, folder):
    written = Counter(bf.strip(raw["produto"] or "") for f in table(folder, "landing_files") for _, raw in bf.records(f["content"]) or [])
    catalog = {r["produto"]: r["categoria"] for r in table(folder, "product_catalog")}
    assert_same(spark_rows(jobs.category_of_product(spark, folder)), rows((p, catalog.get(p), n) for p, n in written.items()))
