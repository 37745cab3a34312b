"""Helpers to compare a Spark DataFrame with rows from DuckDB or Python."""

import datetime as dt
from collections import Counter
from decimal import Decimal

TABLES = ["landing_files", "product_catalog", "arrival_notices", "file_ledger", "sale_facts", "sale_rejects", "archive_objects"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v.is_integer():
        return Decimal(int(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    return v


def rows(values):
    return Counter(tuple(_norm(v) for v in r) for r in values)


def spark_rows(df):
    return rows(tuple(r) for r in df.collect())


def duckdb_rows(folder, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return rows(con.execute(sql).fetchall())


def assert_same(got, expected, limit=5):
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:limit]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:limit]}"
    )


def origins(spark, folder):
    """Each landing file name's sender."""
    from ledgerline.plans import jobs

    return {r["original_name"]: r["origem"] for r in jobs.origin_from_name(spark, folder).collect()}
