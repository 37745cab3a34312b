"""A plain-Python statement of the load, row by row, used as the oracle for
the Spark jobs.  It follows the rules directly (csv module, Decimal, datetime)
and shares no code with the library."""

import csv
import datetime as dt
import hashlib
import io
import re
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ["venda_id_origem", "data_venda", "filial", "produto", "categoria", "quantidade", "valor_unitario"]
WHITESPACE = set(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0     　") | {
    chr(c) for c in range(0x2000, 0x200B)}


def strip(s):
    s = "" if s is None else s
    i, j = 0, len(s)
    while i < j and s[i] in WHITESPACE:
        i += 1
    while j > i and s[j - 1] in WHITESPACE:
        j -= 1
    return s[i:j]


def name_of(path):
    return path.rsplit("/", 1)[-1]


def records(content):
    """[(linha, {field: raw or None})] of one file's bytes."""
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        text = text[1:]
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    if not rows:
        return []
    header, out = rows[0], []
    for i, r in enumerate(rows[1:], start=2):
        d = {}
        for k, v in zip(header, r):
            d[k] = v
        out.append((i, {f: (d.get(f) or None) for f in FIELDS}))
    return out


def parse_date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def parse_qty(s):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if 1 <= v <= 2**31 - 1 else None


def parse_price(s):
    """(exact to 12 places or None, stored to 2 places or None)."""
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None, None
    try:
        v = Decimal(s)
    except InvalidOperation:
        return None, None
    if not v > 0:
        return None, None
    exact = v.quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP) if v < Decimal(10) ** 15 else None
    stored = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if v < Decimal(10) ** 10 - Decimal("0.005") else None
    if stored is not None and stored == 0:
        stored = None
    return exact, stored


def classify(recs, origem, catalog):
    """[(linha, raw, motivo, detalhe, typed or None, winner linha or None)] in record order."""
    out, first = [], {}
    for linha, raw in recs:
        c = {f: strip(raw[f]) for f in FIELDS}
        motivo = detalhe = typed = None
        date = parse_date(c["data_venda"])
        qty = parse_qty(c["quantidade"])
        exact, stored = parse_price(c["valor_unitario"])
        total = None
        if qty is not None and exact is not None:
            total = (qty * exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
            if total > Decimal("999999999999.99"):
                total = None
        if c["venda_id_origem"] == "":
            motivo = "venda_id_origem_ausente"
        elif date is None:
            motivo, detalhe = "data_venda_invalida", raw["data_venda"]
        elif qty is None:
            motivo, detalhe = "quantidade_invalida", raw["quantidade"]
        elif stored is None or total is None or qty * stored != total:
            motivo, detalhe = "valor_unitario_invalido", raw["valor_unitario"]
        elif catalog.get(c["produto"]) != c["categoria"]:
            motivo, detalhe = "produto_invalido_ou_incompativel", f"{c['produto']}/{c['categoria']}"
        winner = None
        if motivo is None:
            key = (origem, c["venda_id_origem"])
            if key in first:
                motivo, detalhe, winner = "duplicado_no_arquivo", c["venda_id_origem"], first[key]
            else:
                first[key] = linha
                typed = dict(origem=origem, filial=c["filial"], categoria=c["categoria"], produto=c["produto"],
                             venda_id_origem=c["venda_id_origem"], data_venda=date, quantidade=qty,
                             valor_unitario=stored, valor_total=total)
        out.append((linha, raw, motivo, detalhe, typed, winner))
    return out


def payload(raw):
    return ",".join(raw[f] or "" for f in FIELDS)


def derived_file_id(sha):
    h = hashlib.sha256(("ledgerline-file:" + sha).encode()).hexdigest()
    return f"{h[0:8]}-{h[8:12]}-5{h[13:16]}-{h[16:20]}-{h[20:32]}"


class Load:
    """The whole load over plain rows (dicts from pyarrow); ``origins`` has each file name's sender."""

    def __init__(self, landing, ledger, facts, catalog, origins):
        self.origins = origins
        self.catalog = {r["produto"]: r["categoria"] for r in catalog}
        self.arrivals = []
        for r in landing:
            name = name_of(r["path"])
            self.arrivals.append(dict(
                path=r["path"], mtime=r["modification_time"], content=r["content"], name=name,
                origem=origins[name], sha=hashlib.sha256(r["content"]).hexdigest(), size=len(r["content"])))
        by_sha = {}
        for r in ledger:
            by_sha.setdefault(r["sha256"], []).append(r)
        self.ledger = ledger
        self.ledger_by_sha = {s: sorted(rs, key=lambda x: (x["received_at"], x["file_id"])) for s, rs in by_sha.items()}
        first = {}
        for a in self.arrivals:
            k = (a["mtime"], a["path"])
            if a["sha"] not in first or k < first[a["sha"]]:
                first[a["sha"]] = k
        for a in self.arrivals:
            entries = self.ledger_by_sha.get(a["sha"], [])
            done = any(e["status"] == "concluido" for e in entries)
            if done or (a["mtime"], a["path"]) > first[a["sha"]]:
                a["decisao"] = "duplicado"
            elif entries:
                a["decisao"] = "retomado"
            else:
                a["decisao"] = "novo"
            a["file_id"] = entries[0]["file_id"] if entries else derived_file_id(a["sha"])
        self.processed = {}
        for a in sorted(self.arrivals, key=lambda a: (a["mtime"], a["path"])):
            if a["decisao"] != "duplicado" and a["sha"] not in self.processed:
                self.processed[a["sha"]] = a
        self.stored_keys = {(f["origem"], f["venda_id_origem"]) for f in facts}
        self.facts = facts
        self.classified = {}
        for sha, a in self.processed.items():
            recs = records(a["content"])
            self.classified[sha] = None if recs is None else classify(recs, a["origem"], self.catalog)

    def valid_sales(self):
        out = []
        for sha, rows in self.classified.items():
            a = self.processed[sha]
            for linha, raw, motivo, detalhe, typed, _ in rows or []:
                if motivo is None:
                    out.append(dict(sha256=sha, linha_origem=linha, file_id=a["file_id"], mtime=a["mtime"],
                                    path=a["path"], **typed))
        return out

    def rejected_rows(self):
        out = []
        for sha, rows in self.classified.items():
            a = self.processed[sha]
            for linha, raw, motivo, detalhe, typed, _ in rows or []:
                if motivo is not None:
                    out.append((sha, linha, a["file_id"], payload(raw), motivo, detalhe))
        return out

    def drops_and_inserts(self):
        valid = self.valid_sales()
        winner = {}
        for v in valid:
            k = (v["origem"], v["venda_id_origem"])
            order = (v["mtime"], v["path"], v["sha256"])
            if k not in winner or order < winner[k]:
                winner[k] = order
        drops, inserts = [], []
        for v in valid:
            k = (v["origem"], v["venda_id_origem"])
            if k in self.stored_keys:
                drops.append((v["sha256"], v["linha_origem"], k[0], k[1], "ja_gravada"))
            elif winner[k] != (v["mtime"], v["path"], v["sha256"]):
                drops.append((v["sha256"], v["linha_origem"], k[0], k[1], "arquivo_anterior"))
            else:
                inserts.append(v)
        return drops, inserts

    def file_counts(self):
        out = []
        for sha, rows in self.classified.items():
            a = self.processed[sha]
            if rows is None:
                out.append((sha, a["file_id"], "falha", None, None, None))
            else:
                valid = sum(1 for r in rows if r[2] is None)
                out.append((sha, a["file_id"], "concluido", len(rows), valid, len(rows) - valid))
        return out

    def outcomes(self):
        counts = {c[0]: c for c in self.file_counts()}
        out = []
        for a in self.arrivals:
            if a["decisao"] == "duplicado":
                out.append((a["path"], a["mtime"], a["sha"], "duplicado", a["file_id"], 0, 0, 0))
            else:
                c = counts[a["sha"]]
                status = "falha" if c[2] == "falha" else "ok"
                out.append((a["path"], a["mtime"], a["sha"], status, a["file_id"], c[4], c[5], c[3]))
        return out


def measures(rows):
    """(revenue, count, ticket) of a list of line totals."""
    rev = sum(rows, Decimal(0))
    n = len(rows)
    ticket = (rev / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if n else Decimal(0)
    return rev, n, ticket


def gold(facts):
    """Rows (mart, chave, categoria, faturamento, quantidade_vendas, ticket_medio)."""
    groups = {}
    for f in facts:
        for key in (("geral", "", None), ("filial", f["filial"], None), ("categoria", f["categoria"], None),
                    ("produto", f["produto"], f["categoria"])):
            groups.setdefault(key, []).append(f["valor_total"])
    groups.setdefault(("geral", "", None), [])
    return [(k[0], k[1], k[2], *measures(v)) for k, v in groups.items()]
