"""Tables recovered from the archive, and the versions of sales, against plain Python on tables with repeated rows."""

from collections import Counter, defaultdict
from decimal import Decimal
from hashlib import sha256

import brute_force as bf
from compare import assert_same, rows, spark_rows
from ledgerline.plans import runs
from test_stored_results import folder, load, table

VALUES = ["filial", "categoria", "produto", "data_venda", "quantidade", "valor_unitario"]
__all__ = ["folder", "load"]


def test_recovered_contents(spark, folder, load):
    arrived = {sha: a for sha, a in load.processed.items() if load.classified[sha] is not None}
    before = sorted((r for r in table(folder, "file_ledger") if r["status"] == "concluido"), key=lambda r: (r["received_at"], r["sha256"]))
    after = sorted(arrived, key=lambda sha: (arrived[sha]["mtime"], arrived[sha]["path"]))
    counts = {c[0]: (c[4], c[5]) for c in load.file_counts()}
    wanted = [(r["sha256"], r["origem"], (r["linhas_validas"], r["linhas_rejeitadas"])) for r in before]
    wanted += [(sha, load.origins[bf.name_of(arrived[sha]["path"])], counts[sha]) for sha in after]
    objects = {sha256(r["content"]).hexdigest(): r["content"] for r in table(folder, "archive_objects")} | {s: arrived[s]["content"] for s in after}
    taken, expected = set(), []
    for sha, origem, recorded in wanted:
        found = bf.classify(bf.records(objects[sha]) or [], origem, load.catalog) if sha in objects else []
        valid = [r[4] for r in found if r[2] is None]
        new = [v for v in valid if (origem, v["venda_id_origem"]) not in taken]
        taken |= {(origem, v["venda_id_origem"]) for v in new}
        rejected = len(found) - len(valid)
        state = "perdido" if sha not in objects else "recuperado" if recorded == (len(valid), rejected) else "divergente"
        expected.append((sha, state, len(new), sum((v["valor_total"] for v in new), Decimal(0)), rejected))
    assert {e[1] for e in expected} >= {"perdido", "recuperado"}
    assert_same(spark_rows(runs.recover_history(spark, folder)), rows(expected))


def test_versions_of_sales(spark, folder, load):
    receipts = defaultdict(list)
    for f in table(folder, "sale_facts"):
        receipts[f["origem"], f["venda_id_origem"]].append((f["ingested_at"], f))
    for v in sorted(load.valid_sales(), key=lambda v: (v["mtime"], v["path"], v["sha256"])):
        receipts[v["origem"], v["venda_id_origem"]].append((v["mtime"], v))
    expected = []
    for key, received in receipts.items():
        versions = [r for i, r in enumerate(received) if not i or any(r[1][c] != received[i - 1][1][c] for c in VALUES)]
        for i, (at, row) in enumerate(versions):
            until = versions[i + 1][0] if i + 1 < len(versions) else None
            expected.append((*key, i + 1, at, until, row["linha_origem"], *(row[c] for c in VALUES), row["valor_total"]))
    assert max(Counter(e[:2] for e in expected).values()) > 1
    assert_same(spark_rows(runs.sale_version_history(spark, folder)), rows(expected))
