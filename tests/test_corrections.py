"""Recalled files and reloaded rejects against plain Python, on tables with repeated rows."""

from collections import defaultdict

import brute_force as bf
import pytest
from compare import assert_same, rows, spark_rows
from ledgerline.operators.insights import suggest_products
from ledgerline.plans.corrections import recall_replaced, reload_fixed
from ledgerline.plans.ingest import Loader
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import TableFolder
from test_stored_results import folder, load, table

__all__ = ["folder", "load"]
COLUMNS = ["file_id", "linha_origem", "origem", "venda_id_origem", "filial", "categoria", "produto", "data_venda", "quantidade",
           "valor_unitario", "valor_total"]


def replaced(load):
    """Hashes of contents whose every arrival was followed by other bytes under its path."""
    by_path = defaultdict(list)
    for a in load.arrivals:
        by_path[a["path"]].append(a)
    current = {a["sha"] for a in load.arrivals if not any(b["mtime"] > a["mtime"] and b["sha"] != a["sha"] for b in by_path[a["path"]])}
    return {a["sha"] for a in load.arrivals} - current


@pytest.fixture()
def loaded(spark, folder, tmp_path):
    t = TableFolder(spark, folder)
    loader = Loader(Warehouse.create(spark, str(tmp_path), folder), t.landing(), t.catalog())
    loader.run()
    return t, loader


def check_tables(wh, facts, rejects):
    tables = wh.snapshot()
    assert_same(spark_rows(tables.facts.select(*COLUMNS)), rows(tuple(f[c] for c in COLUMNS) for f in facts))
    assert_same(spark_rows(tables.rejects.select("file_id", "linha_origem", "motivo")), rows(rejects))
    assert_same(spark_rows(wh.latest_gold()), rows(bf.gold(facts)))


def test_recalled_files_leave_no_trace(folder, load, loaded):
    t, loader = loaded
    out = {sha for sha in replaced(load) if sha in load.processed}
    assert out
    without = bf.Load([r for r in table(folder, "landing_files") if bf.hashlib.sha256(r["content"]).hexdigest() not in out],
                      table(folder, "file_ledger"), table(folder, "sale_facts"), table(folder, "product_catalog"), load.origins)
    before, after = ({(f["origem"], f["venda_id_origem"]): f for f in x.drops_and_inserts()[1]} for x in (load, without))
    expected = []
    for key, fact in before.items():
        if fact["sha256"] in out:
            heir = after.get(key)
            expected.append((*key, fact["sha256"], fact["valor_total"], heir and heir["sha256"], heir and heir["valor_total"]))
    assert_same(spark_rows(recall_replaced(loader.wh, t.landing(), t.catalog())), rows(expected))
    rejects = [(r["file_id"], r["linha_origem"], r["motivo"]) for r in table(folder, "sale_rejects")]
    rejects += [(r[2], r[1], r[4]) for r in without.rejected_rows()]
    facts = table(folder, "sale_facts") + list(after.values())
    check_tables(loader.wh, facts, rejects)
    commits = len(loader.wh.log())
    assert recall_replaced(loader.wh, t.landing(), t.catalog()).isEmpty()
    assert len(loader.wh.log()) == commits


def test_freed_keys_go_to_the_next_file(spark, folder, tmp_path):
    """Files made up for the test: the first of three with the same sale is replaced by one without it."""
    import datetime as dt

    t = TableFolder(spark, folder)
    name, kind = next((r["produto"], r["categoria"]) for r in table(folder, "product_catalog") if "," not in r["produto"] + r["categoria"])
    sale = lambda key, n: f"venda_id_origem,data_venda,filial,produto,categoria,quantidade,valor_unitario\n{key},2026-09-01,F,{name},{kind},{n},2.00\n"
    sent = [("VENDAS_ZZ1_1.csv", sale("made-up-1", 1)), ("VENDAS_ZZ1_1.csv", sale("made-up-2", 2)),
            ("VENDAS_ZZ1_2.csv", sale("made-up-1", 3)), ("VENDAS_ZZ1_3.csv", sale("made-up-1", 4))]
    landing = spark.createDataFrame([(f"s3a://entrada/{path}", dt.datetime(2026, 9, 1, i), len(text), bytearray(text.encode()))
                                     for i, (path, text) in enumerate(sent)], t.landing().schema)
    wh = Warehouse.create(spark, str(tmp_path), folder)
    for part in ("_1.csv", "_2.csv", "_3.csv"):
        Loader(wh, landing.where(landing.path.endswith(part)), t.catalog()).run()
    changed = recall_replaced(wh, landing, t.catalog()).collect()
    assert [(r.venda_id_origem, int(r.valor_antes), int(r.valor_depois)) for r in changed] == [("made-up-1", 2, 6)]
    found = wh.snapshot().facts.where("origem = 'ZZ1'").select("venda_id_origem", "quantidade")
    assert sorted(map(tuple, found.collect())) == [("made-up-1", 3), ("made-up-2", 2)]
    Loader(wh, landing.limit(1), t.catalog()).run()  # the sender sends the first file again
    assert wh.snapshot().facts.where("origem = 'ZZ1'").count() == 2
    assert Loader(wh, landing.limit(0), t.catalog()).rebuild_gold().isEmpty()


def test_fixed_rejects_are_stored_once(folder, load, loaded):
    t, loader = loaded
    classified = loader.plan.classified()
    fixes = suggest_products(classified, t.catalog()).selectExpr("sha256", "linha_origem", "produto_sugerido produto", "categoria_sugerida categoria")
    accepted = {(r.sha256, r.linha_origem): r for r in fixes.collect()}
    facts = table(folder, "sale_facts") + load.drops_and_inserts()[1]
    taken = {(f["origem"], f["venda_id_origem"]) for f in facts}
    expected, moved = [], set()
    for sha, a in sorted(load.processed.items(), key=lambda x: (x[1]["mtime"], x[1]["path"], x[0])):
        for line, raw, *_ in load.classified[sha] or []:
            if fix := accepted.get((sha, line)):
                mended = raw | {"produto": fix.produto, "categoria": fix.categoria}
                sale = bf.classify([(line, mended)], a["origem"], load.catalog)[0][4]
                key = sale["origem"], sale["venda_id_origem"]
                expected.append((sha, line, *key, fix.produto, fix.categoria, sale["valor_total"], "chave_ocupada" if key in taken else "gravada"))
                if key not in taken:
                    taken.add(key)
                    moved.add((a["file_id"], line))
                    facts.append(sale | {"file_id": a["file_id"], "linha_origem": line})
    assert moved
    assert_same(spark_rows(reload_fixed(loader.wh, classified, fixes, t.catalog())), rows(expected))
    rejects = [(r["file_id"], r["linha_origem"], r["motivo"]) for r in table(folder, "sale_rejects")]
    rejects += [(r[2], r[1], r[4]) for r in load.rejected_rows() if (r[2], r[1]) not in moved]
    check_tables(loader.wh, facts, rejects)
    ledger = {r.file_id: r for r in loader.wh.snapshot().ledger.collect()}
    for _, file_id, status, total, valid, rejected in load.file_counts():
        n, row = sum(m[0] == file_id for m in moved), ledger[file_id]
        assert status == "falha" or (row.linhas_total, row.linhas_validas, row.linhas_rejeitadas) == (total, valid + n, rejected - n)
    again = reload_fixed(loader.wh, classified, fixes, t.catalog())
    assert {r.resultado for r in again.collect()} <= {"chave_ocupada"}
