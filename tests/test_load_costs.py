"""What a load moves between tasks and holds in Python; results are tested elsewhere."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import psutil
from pyspark.sql import functions as F

from compare import spark_rows
from ledgerline.operators import dedup, validation
from ledgerline.plans.archive import write_archive
from ledgerline.plans.load import LoadPlan
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import SALE_FIELDS
from ledgerline.sources.csv_records import parse_records
from ledgerline.sources.objects import read_objects
from ledgerline.sources.tables import TableFolder


def exchanges(df):
    """The exchanges of a physical plan, as text."""
    return re.findall(r"Exchange [^\n]*", df._jdf.queryExecution().executedPlan().toString())


def python_peaks():
    """Peak memory in MB of each Python worker."""
    peaks = []
    for worker in psutil.Process().children(recursive=True):
        if "pyspark.daemon" in " ".join(worker.cmdline()):
            with open(f"/proc/{worker.pid}/status") as status:
                peaks.append(int(re.search(r"VmHWM:\s+(\d+)", status.read())[1]) / 1024)
    return peaks


def test_archive_writer_holds_few_files(spark, tmp_path):
    def files(count):
        text = F.repeat(F.md5(F.col("id").cast("string")), 32768)
        return spark.range(0, count, 1, 1).select(F.col("id").cast("string").alias("sha256"), F.concat(F.lit("k/"), "id").alias("archive_key"),
                                                  F.concat(F.lit("s3://b/"), "id").alias("bronze_uri"), text.cast("binary").alias("content"))

    for worker in psutil.Process().children(recursive=True):
        if "pyspark.daemon" in " ".join(worker.cmdline()):
            with open(f"/proc/{worker.pid}/clear_refs", "w") as peak:
                peak.write("5")
    write_archive(files(1), str(tmp_path / "one")).collect()
    before = max(python_peaks())
    written = write_archive(files(200), str(tmp_path / "many")).collect()
    assert len(written) == 200 and {r["size_bytes"] for r in written} == {1 << 20}
    assert max(python_peaks()) < before + 60


def test_objects_are_read_a_few_megabytes_at_a_time(tmp_path):
    for n in range(12):
        (tmp_path / f"{n}.csv").write_bytes(b"x" * (1 << 20))
    entries = [{"path": str(tmp_path / f"{n}.csv"), "modified_ns": 0} for n in range(12)]
    batches = list(read_objects(str(tmp_path), "s3a://", entries))
    assert sum(b.num_rows for b in batches) == 12
    assert max(b.nbytes for b in batches) < 6 << 20


def test_records_stay_with_their_file(spark, sf001):
    t = TableFolder(spark, sf001)
    plan = LoadPlan(t.landing(), t.ledger(), t.facts(), t.catalog())
    moved = exchanges(plan.classified_once())
    plan.release()
    assert any("hashpartitioning(sha256" in e for e in moved)
    assert not any("c_venda_id_origem" in e for e in moved)


def test_typing_and_rules_are_compiled(spark, sf001):
    """The JVM compiles no method of more than 8000 bytes; it interprets those, which takes much longer."""
    t = TableFolder(spark, sf001)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Adaptive plans generate their code only while they run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = validation.classify(parse_records(t.landing()).withColumn("origem", F.lit("SP01")), t.catalog())._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) <= 8000


def test_keys_are_compared_without_file_names(spark):
    noon, one = datetime(2026, 9, 1, 12), datetime(2026, 9, 1, 13)
    # Two files of one time, a later one, and one without a time.
    listed = [("s1", "f1", noon, "b"), ("s2", "f2", noon, "a"), ("s3", "f3", one, "a"), ("s4", "f4", None, "c")]
    files = spark.createDataFrame(listed, "sha256 string, file_id string, modification_time timestamp, path string")
    sales = spark.createDataFrame([(s, n, "SP01", f"v{v}") for s, n, v in [
        ("s1", 2, 1), ("s2", 2, 1), ("s3", 2, 1), ("s1", 3, 2), ("s3", 3, 2), ("s4", 2, 2), ("s4", 3, 3), ("s3", 4, 4), ("s3", 5, 5)]],
        "sha256 string, linha_origem int, origem string, venda_id_origem string")
    valid = sales.join(files, "sha256")
    stored = spark.createDataFrame([("SP01", "v4"), ("RJ01", "v5")], "origem string, venda_id_origem string")
    short = dedup.with_drop_reason_by_file(valid, files, stored)
    columns = sorted(valid.columns) + ["motivo_descarte"]
    assert spark_rows(short.select(columns)) == spark_rows(dedup.with_drop_reason(valid, stored).select(columns))
    assert short.count() == 9


def test_valid_rows_stay_where_few_keys_are_contested(spark):
    noon, one = datetime(2026, 9, 1, 12), datetime(2026, 9, 1, 13)
    valid = spark.createDataFrame(
        [("s1", noon, "b", "SP01", f"v{n}") for n in (1, 2, 3)] + [("s2", one, "a", "SP01", f"v{n}") for n in (1, 4, 5)] + [("s3", None, "c", None, "v1")],
        "sha256 string, modification_time timestamp, path string, origem string, venda_id_origem string")
    stored = spark.createDataFrame([("SP01", "v3"), ("SP01", "v4"), ("SP01", "v9")], "origem string, venda_id_origem string")
    staged = []

    def stage(df):
        staged.append(df.collect())
        return spark.createDataFrame(staged[-1], df.schema)

    decided = dedup.with_drop_reason(valid, stored, stage=stage)
    assert spark_rows(decided) == spark_rows(dedup.with_drop_reason(valid, stored))
    assert sorted(r["venda_id_origem"] for r in staged[0]) == ["v1", "v3", "v4"]
    assert not any("hashpartitioning" in e for e in exchanges(decided))


def test_records_without_an_id_are_dealt_out(spark):
    catalog = spark.createDataFrame([("Caneta", "Papelaria")], "produto string, categoria string")
    cells = {name: F.lit("") for name in SALE_FIELDS}
    records = spark.range(2, 1002).select(F.lit("s1").alias("sha256"), F.lit("SP01").alias("origem"), F.col("id").cast("int").alias("linha_origem"),
                                          *[cell.alias(name) for name, cell in cells.items()])
    classified = validation.classify(records, catalog, arrival_keys=("sha256",), tasks=8)
    sizes = classified.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 250
    assert {r["motivo"] for r in classified.select("motivo").distinct().collect()} == {"venda_id_origem_ausente"}


def test_writers_of_one_warehouse_take_turns(spark, sf001, tmp_path):
    first, second, other = (Warehouse(spark, str(tmp_path / name), sf001) for name in ("one", "one", "two"))

    def is_free(warehouse):
        free = warehouse.turn().acquire(blocking=False)
        if free:
            warehouse.turn().release()
        return free

    with ThreadPoolExecutor(1) as thread:
        with first.turn():
            assert [thread.submit(is_free, w).result() for w in (second, other)] == [False, True]
        assert thread.submit(is_free, second).result()
