"""Edge cases of parsing and the ordered rules, on small files built here.

All sale rows below are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.load import all_records
from ledgerline.operators import validation

HEADER = "venda_id_origem,data_venda,filial,produto,categoria,quantidade,valor_unitario"
CATALOG = [("Mouse", "Acessórios", Decimal("10.00")), ("Cama, Box", "Cama, Mesa e Banho", Decimal("1.00"))]


def _classify(spark, files):
    landing = spark.createDataFrame(
        [(f"s3a://entrada/{name}", dt.datetime(2026, 10, 1, 0, 0, i), bytearray(body.encode("utf-8")))
         for i, (name, body) in enumerate(files)],
        "path string, modification_time timestamp, content binary",
    ).withColumn("length", F.octet_length("content").cast("bigint"))
    catalog = spark.createDataFrame(CATALOG, "produto string, categoria string, preco_base decimal(12,2)")
    out = validation.classify(all_records(landing), catalog)
    return {r["linha_origem"]: (r["motivo"], r["detalhe"]) for r in out.collect()}


ROWS = [
    # (row text, expected reason, expected detail)
    ("A1,2026-07-03,SP01,Mouse,Acessórios,2,10.00", None, None),
    (",bad-date,SP01,Mouse,Acessórios,2,10.00", "venda_id_origem_ausente", None),
    ("A2,2026-02-30,SP01,Mouse,Acessórios,2,10.00", "data_venda_invalida", "2026-02-30"),
    ("A3,0000-01-01,SP01,Mouse,Acessórios,2,10.00", "data_venda_invalida", "0000-01-01"),
    ("A4,2026-7-3,SP01,Mouse,Acessórios,+3,1e2", None, None),
    ("A5,2026-07-03,SP01,Mouse,Acessórios,3.0,10.00", "quantidade_invalida", "3.0"),
    ("A6,2026-07-03,SP01,Mouse,Acessórios,1_000,10.00", "quantidade_invalida", "1_000"),
    ("A7,2026-07-03,SP01,Mouse,Acessórios,2147483648,10.00", "quantidade_invalida", "2147483648"),
    ("A8,2026-07-03,SP01,Mouse,Acessórios,1,1.005", "valor_unitario_invalido", "1.005"),
    ("A9,2026-07-03,SP01,Mouse,Acessórios,1,1.004", None, None),
    ("B1,2026-07-03,SP01,Mouse,Acessórios,1,NaN", "valor_unitario_invalido", "NaN"),
    ('B2,2026-07-03,SP01,Mouse,Acessórios,1,"1,50"', "valor_unitario_invalido", "1,50"),
    ("B3,2026-07-03,SP01,mouse,Acessórios,1,.5", "produto_invalido_ou_incompativel", "mouse/Acessórios"),
    ("B4,2026-07-03,SP01,Mouse,Móveis,1,.5", "produto_invalido_ou_incompativel", "Mouse/Móveis"),
    ("A1,2026-07-03,SP01,Mouse,Acessórios,9,9.99", "duplicado_no_arquivo", "A1"),
    ("B5,bad,SP01,Mouse,Acessórios,1,1.00", "data_venda_invalida", "bad"),
    ("B5,2026-07-03,SP01,Mouse,Acessórios,1,1.00", None, None),
    ("\tB6\u00a0,\u20032026-07-03 ,,Mouse,Acessórios,007,0.50", None, None),
    ('B7,2026-07-03,X,"Cama, Box","Cama, Mesa e Banho",1,1.00', None, None),
    ("B8,2026-07-03,SP01,Mouse,Acessórios,1,Infinity", "valor_unitario_invalido", "Infinity"),
]


def test_rules_in_order(spark):
    body = HEADER + "\n" + "\n".join(r[0] for r in ROWS) + "\n"
    got = _classify(spark, [("VENDAS_SP01_20261001_1.csv", body)])
    expected = {i + 2: (r[1], r[2]) for i, r in enumerate(ROWS)}
    assert got == expected


def test_header_binding_bom_crlf_and_blank_lines(spark):
    # Reordered columns, an extra quoted column with a newline, a repeated name
    # (last wins), a BOM, CRLF line ends and blank lines that are not records.
    body = ("\ufeff\r\nvalor_unitario,venda_id_origem,observacao,data_venda,produto,categoria,quantidade,"
            "venda_id_origem\r\n"
            '10.00,IGNORED,"multi\r\nline, text",2026-07-03,Mouse,Acessórios,2,C1\r\n\r\n'
            '10.00,IGNORED,"x",2026-07-03,Mouse,Acessórios,2,C1\r\n   \r\n')
    got = _classify(spark, [("VENDAS_SP01_20261001_2.csv", body)])
    assert got == {
        2: (None, None),
        3: ("duplicado_no_arquivo", "C1"),
        4: ("venda_id_origem_ausente", None),
    }


def test_unknown_origin_and_invalid_utf8(spark):
    landing = spark.createDataFrame(
        [("s3a://entrada/sales.csv", dt.datetime(2026, 10, 1), bytearray((HEADER + "\nZ1,2026-07-03,,Mouse,"
                                                                            "Acessórios,1,1.00\n").encode())),
         ("s3a://entrada/VENDAS_PA13_x.csv", dt.datetime(2026, 10, 2), bytearray(b"\xe9t\xe9\n"))],
        "path string, modification_time timestamp, content binary")
    recs = all_records(landing).collect()
    assert [(r["origem"], r["linha_origem"]) for r in recs] == [("DESCONHECIDA", 2)]


@pytest.mark.parametrize("name,origin", [
    ("VENDAS_PA13_20261103_0500012.csv", "PA13"), ("vendas.csv", "DESCONHECIDA"),
    ("VENDAS-PA13-1.csv", "DESCONHECIDA"), ("export_PA13.csv", "PA13.csv"), ("a__b.csv", ""),
])
def test_origin_from_name(spark, name, origin):
    from ledgerline.functions.text import origin_from_name

    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(origin_from_name(F.col("n"))).first()[0] == origin


def test_ticket_rounds_once(spark):
    from ledgerline.operators.marts import kpis

    facts = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "valor_total decimal(14,2)")
    assert kpis(facts).first()["ticket_medio"] == Decimal("1.01")
    many = spark.range(20001).select(
        F.when(F.col("id") == 0, F.lit(Decimal("100.00"))).otherwise(F.lit(Decimal("0.00")))
        .cast("decimal(14,2)").alias("valor_total"))
    assert kpis(many).first()["ticket_medio"] == Decimal("0.00")
    empty = spark.createDataFrame([], "valor_total decimal(14,2)")
    assert tuple(kpis(empty).first()) == (1, Decimal("0.00"), 0, Decimal("0.00"))
