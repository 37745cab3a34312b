"""Queries on small tables written here, with their rows spelled out."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import origin_from_name


@pytest.mark.parametrize("name, origin", [
    ("VENDAS_PA13_20261103_0500012.csv", "PA13"),
    ("vendas.csv", "DESCONHECIDA"),
    ("VENDAS-PA13-1.csv", "DESCONHECIDA"),
    ("export_PA13.csv", "PA13.csv"),
    ("a__b.csv", ""),
])
def test_origin_from_name(spark, name, origin):
    assert spark.range(1).select(origin_from_name(F.lit(name))).first()[0] == origin
