"""Parse CSV file contents held in a binary column into raw text records.

The whole parse stays inside Spark SQL expressions (regular expressions and
array functions), so it runs in the JVM with no Python per row.  The grammar:

* comma separator; a cell that starts with a double quote is quoted, a doubled
  quote inside it is a literal quote, and text after the closing quote is kept
  as written (lenient reading); a quote inside an unquoted cell is literal;
* LF, CRLF or bare CR end a record unless inside quotes;
* a leading byte-order mark and empty lines are ignored; a line holding only
  white space is a record;
* the first record is the header; cells bind to the sale fields by exact header
  name, the last of repeated names winning; other columns are ignored; a
  missing column, a missing cell or an empty cell is NULL.

Each file is one input row, so its records come out of one task in order; the
record ordinal counts records (header = 1), not physical lines.  Files whose
bytes are not valid UTF-8 produce no records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import SALE_FIELDS

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"[^,\r\n]*+)?'
_PLAIN = r'[^,\r\n"][^,\r\n]*+'
_CELL = f"(?:{_QUOTED}|{_PLAIN})?"
# One record (cells joined by commas) followed by its line end or the end of text.
RECORD_PATTERN = f"({_CELL}(?:,{_CELL})*+)(?:\\r\\n|\\n|\\r|\\z)"
# One cell of a record preceded by its comma; records are split with a comma
# put in front, so every match is non-empty and no separator is skipped.
CELL_PATTERN = f",({_CELL})"
_QUOTED_BODY = r'(?s)^"([^"]*+(?:""[^"]*+)*+)'
_QUOTED_TAIL = r'(?s)^"[^"]*+(?:""[^"]*+)*+"(.*)$'


def unquote(cell: Column) -> Column:
    """Text of a cell as written: quotes removed, doubled quotes undone."""
    body = F.replace(F.regexp_extract(cell, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(cell, _QUOTED_TAIL, 1)
    return F.when(cell.startswith('"'), F.concat(body, tail)).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Array of the cells of one record, as written but without their quotes."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)
    # Without quotes every comma separates cells, and a plain split takes less time.
    return F.when(F.contains(record, F.lit('"')), F.transform(quoted, unquote)).otherwise(F.split(record, ",", -1))


def file_text(content: Column) -> Column:
    """Decoded text of a file, without a leading byte-order mark."""
    return F.regexp_replace(content.cast("string"), "^\\x{FEFF}", "")


def is_utf8(content: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (empty content included)."""
    return F.is_valid_utf8(content.cast("string"))


def split_records(text: Column) -> Column:
    """Array of the records in a text, without empty lines."""
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), lambda r: r != "")


def parse_records(files: DataFrame, keep=("path", "modification_time"), content="content") -> DataFrame:
    """One row per data record of every file with valid UTF-8 content.

    ``keep`` columns identify the file and are carried to each record.  The
    result has those columns, ``linha_origem`` (header = 1) and the seven sale
    fields as nullable strings exactly as written.
    """
    # The records are bound to a name inside the generator, so a file is split once.
    parts = F.transform(F.array(split_records(file_text(F.col(content)))), lambda records: F.struct(
        split_cells(F.get(records, 0)).alias("_header"),
        F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0))).alias("_data"),
        F.lit(2).alias("_first")))
    return bind_records(files.where(is_utf8(F.col(content))).select(*keep, F.inline(parts)), keep)


def bind_records(parts: DataFrame, keep) -> DataFrame:
    """Records with their cells bound to the sale fields.

    ``parts`` has the ``keep`` columns, ``_header`` (the file's column names),
    ``_data`` (an array of records) and ``_first`` (the ordinal of the first of them).
    """
    # Position (1-based) of the last header cell with each field name, NULL if absent.
    positions = []
    for name in SALE_FIELDS:
        from_end = F.array_position(F.reverse(F.col("_header")), F.lit(name))
        positions.append(F.when(from_end > 0, F.size(F.col("_header")) - from_end + 1).alias(f"_pos_{name}"))
    exploded = parts.select(*keep, *positions, "_first", "_data").select(
        *keep, *[F.col(f"_pos_{n}") for n in SALE_FIELDS], "_first", F.posexplode("_data").alias("_i", "_record"))
    cells = exploded.select(
        *keep,
        *[F.col(f"_pos_{n}") for n in SALE_FIELDS],
        (F.col("_i") + F.col("_first")).cast("int").alias("linha_origem"),
        split_cells(F.col("_record")).alias("_cells"),
    )
    fields = []
    for name in SALE_FIELDS:
        raw = F.get(F.col("_cells"), F.col(f"_pos_{name}") - 1)
        fields.append(F.nullif(raw, F.lit("")).alias(name))
    return cells.select(*keep, "linha_origem", *fields)
