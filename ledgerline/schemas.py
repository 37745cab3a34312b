"""Column names, codes and table schemas shared by every job.

Identifiers are Portuguese because they are the data contract of the files and
tables this library reads and writes.
"""

from pyspark.sql import types as T

# The seven sale fields of a CSV record, in canonical order.
SALE_FIELDS = [
    "venda_id_origem",
    "data_venda",
    "filial",
    "produto",
    "categoria",
    "quantidade",
    "valor_unitario",
]

# Rejection reasons, in the order the rules are applied.
REASON_MISSING_ID = "venda_id_origem_ausente"
REASON_BAD_DATE = "data_venda_invalida"
REASON_BAD_QUANTITY = "quantidade_invalida"
REASON_BAD_PRICE = "valor_unitario_invalido"
REASON_BAD_PRODUCT = "produto_invalido_ou_incompativel"
REASON_IN_FILE_DUPLICATE = "duplicado_no_arquivo"

# Ledger statuses.
STATUS_RECEIVED = "recebido"
STATUS_PROCESSING = "processando"
STATUS_DONE = "concluido"
STATUS_DUPLICATE = "duplicado"
STATUS_FAILED = "falha"
LEDGER_STATUSES = [STATUS_RECEIVED, STATUS_PROCESSING, STATUS_DONE, STATUS_DUPLICATE, STATUS_FAILED]

# Per-arrival decisions of the file dedup step.
DECISION_NEW = "novo"
DECISION_RESUME = "retomado"
DECISION_DUPLICATE = "duplicado"

# Origin used when a file name has no '_' token.
UNKNOWN_ORIGIN = "DESCONHECIDA"

# Reasons a valid record does not become a fact.
DROP_ALREADY_STORED = "ja_gravada"
DROP_EARLIER_FILE = "arquivo_anterior"

MONEY_TOTAL = T.DecimalType(14, 2)
MONEY_PRICE = T.DecimalType(12, 2)
MONEY_REVENUE = T.DecimalType(16, 2)
MONEY_TICKET = T.DecimalType(14, 2)
EXACT_PRICE = T.DecimalType(27, 12)

LANDING = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

CATALOG = T.StructType([
    T.StructField("produto", T.StringType(), False),
    T.StructField("categoria", T.StringType(), False),
    T.StructField("preco_base", MONEY_PRICE, True),
])

NOTICES = T.StructType([
    T.StructField("delivery_id", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

LEDGER = T.StructType([
    T.StructField("file_id", T.StringType(), False),
    T.StructField("original_name", T.StringType(), False),
    T.StructField("origem", T.StringType(), False),
    T.StructField("sha256", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("bronze_uri", T.StringType(), True),
    T.StructField("flow_run_id", T.StringType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("linhas_total", T.IntegerType(), True),
    T.StructField("linhas_validas", T.IntegerType(), True),
    T.StructField("linhas_rejeitadas", T.IntegerType(), True),
])

FACTS = T.StructType([
    T.StructField("venda_sk", T.LongType(), False),
    T.StructField("file_id", T.StringType(), False),
    T.StructField("origem", T.StringType(), False),
    T.StructField("filial", T.StringType(), False),
    T.StructField("categoria", T.StringType(), False),
    T.StructField("produto", T.StringType(), False),
    T.StructField("venda_id_origem", T.StringType(), False),
    T.StructField("data_venda", T.DateType(), False),
    T.StructField("quantidade", T.IntegerType(), False),
    T.StructField("valor_unitario", MONEY_PRICE, False),
    T.StructField("valor_total", MONEY_TOTAL, False),
    T.StructField("linha_origem", T.IntegerType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
])

REJECTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("file_id", T.StringType(), False),
    T.StructField("linha_origem", T.IntegerType(), False),
    T.StructField("payload_raw", T.StringType(), False),
    T.StructField("motivo", T.StringType(), False),
    T.StructField("detalhe", T.StringType(), True),
    T.StructField("rejected_at", T.TimestampType(), False),
])

TABLE_SCHEMAS = {
    "landing_files": LANDING,
    "product_catalog": CATALOG,
    "arrival_notices": NOTICES,
    "file_ledger": LEDGER,
    "sale_facts": FACTS,
    "sale_rejects": REJECTS,
}
