"""CSV files that are larger than a task's memory, read in chunks by many tasks.

A line end inside a quoted cell does not end a record, so where records begin in a
chunk depends on all that lies before it.  Each chunk is therefore scanned for both
cases, beginning outside of quotes and inside of them.  Each case gives a number of
records and says whether the chunk ends inside quotes.  Putting these together in
the order of the chunks tells the true case and the first record's ordinal of each.

Files come as rows of ``location`` (where a task can open the object) and key columns.
"""

import codecs
import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.csv_records import bind_records, split_cells, split_records
from ledgerline.sources.objects import filesystem

CHUNK_BYTES = 32 << 20
#: Text that is handed on together; a record may be longer.
PIECE_BYTES = 1 << 20
READ_BYTES = 8 << 20

_REST_OF_QUOTED = rb'[^"]*+(?:""[^"]*+)*+(?:"[^,\r\n]*+)?'
_CELL = rb'(?:"' + _REST_OF_QUOTED + rb'|[^,\r\n"][^,\r\n]*+)?'
_END = rb"(\r\n|\n|\r|\Z)"
_RECORD = re.compile(_CELL + rb"(?:," + _CELL + rb")*+" + _END)
#: What is left of a record that begins before the text, inside a quoted cell.
_REST = re.compile(_REST_OF_QUOTED + rb"(?:," + _CELL + rb")*+" + _END)
_LINE_END = re.compile(rb"[\r\n]")


def _fingerprint(location: str) -> tuple[str, int, bool]:
    """SHA-256, size and whether the bytes are UTF-8, from one pass over the object."""
    files, path = filesystem(location)
    digest, size, decoder, valid = hashlib.sha256(), 0, codecs.getincrementaldecoder("utf-8")(), True
    with files.open_input_stream(path) as source:
        while part := source.read(READ_BYTES):
            digest.update(part)
            size += len(part)
            if valid:
                try:
                    decoder.decode(part)
                except UnicodeDecodeError:
                    valid = False
    try:
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        valid = False
    return digest.hexdigest(), size, valid


def fingerprint_files(files: DataFrame) -> DataFrame:
    """``files`` with sha256, size_bytes and utf8_ok; a task's memory does not grow with its objects."""
    def run(batches):
        for batch in batches:
            found = [_fingerprint(location) for location in batch.column("location").to_pylist()]
            for values, kind in zip(zip(*found) if found else ((), (), ()), (pa.string(), pa.int64(), pa.bool_())):
                batch = batch.append_column(f"_{batch.num_columns}", pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(batch.columns, schema.names)

    schema = T.StructType(files.schema.fields + [T.StructField("sha256", T.StringType()), T.StructField("size_bytes", T.LongType()),
                                                 T.StructField("utf8_ok", T.BooleanType())])
    return files.mapInArrow(run, schema)


class _Chunks:
    """The chunks of one object.  A chunk begins after the first line end at or after its multiple of ``size``."""

    def __init__(self, location: str, size: int):
        files, path = filesystem(location)
        self.source, self.size = files.open_input_file(path), size
        self.length = self.source.size()

    def begin(self, number: int) -> int:
        at = number * self.size
        if not number:
            return 3 if self.source.read_at(min(3, self.length), 0) == codecs.BOM_UTF8 else 0
        while at < self.length:
            part = self.source.read_at(min(READ_BYTES, self.length - at), at)
            if found := _LINE_END.search(part):
                return at + found.end()
            at += len(part)
        return self.length

    def text(self, number: int) -> tuple[int, bytes]:
        begin = self.begin(number)
        end = self.begin(number + 1) if (number + 1) * self.size < self.length else self.length
        return begin, self.source.read_at(max(0, end - begin), begin)


def _scan(text: bytes, in_quotes: bool) -> tuple[int, bool]:
    """Records that begin in ``text``, which ends after a line end, and whether it ends inside quotes."""
    at, records, open_end = 0, 0, False
    if in_quotes:
        rest = _REST.match(text)
        at, open_end = rest.end(), not rest[1]
    while at < len(text):
        found = _RECORD.match(text, at)
        records += found.start(1) > at
        at, open_end = found.end(), not found[1]
    return records, open_end


def _scan_chunks(size: int):
    def run(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                _, text = _Chunks(row["location"], size).text(row["chunk"])
                row["outside"], row["outside_open"] = _scan(text, False)
                row["inside"], row["inside_open"] = _scan(text, True) if text else (0, True)
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("location", pa.string()), ("chunk", pa.int64()), ("outside", pa.int64()), ("outside_open", pa.bool_()),
                        ("inside", pa.int64()), ("inside_open", pa.bool_())])
    return run


SCANNED = "location string, chunk bigint, outside bigint, outside_open boolean, inside bigint, inside_open boolean"


def placed_chunks(scanned: DataFrame) -> DataFrame:
    """Each chunk with ``in_quotes``, whether it begins inside quotes, and ``first``, its first record's ordinal.

    A chunk either fixes the state after it, keeps the one before or turns it round.
    So the state follows from the last chunk that fixes it and the number of turns
    since.  There is one row for each chunk, so a file's rows fit in a task.
    """
    order = Window.partitionBy("location").orderBy("chunk")
    odd_turns = F.sum((F.col("outside_open") & ~F.col("inside_open")).cast("int")).over(order) % 2 == 1
    fixed = F.when(F.col("outside_open") == F.col("inside_open"), F.col("outside_open") != F.col("_odd"))
    after = F.coalesce(F.last("_fixed", ignorenulls=True).over(order), F.lit(False)) != F.col("_odd")
    before = F.lag("_after", 1, False).over(order)
    records = F.when(F.col("in_quotes"), F.col("inside")).otherwise(F.col("outside"))
    return (scanned.withColumn("_odd", odd_turns).withColumn("_fixed", fixed).withColumn("_after", after).withColumn("in_quotes", before)
            .select("location", "chunk", "in_quotes", (F.sum(records).over(order) - records + 1).alias("first")))


def _read_pieces(size: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for first, text in _pieces(_Chunks(row["location"], size), row["chunk"], row["in_quotes"], row["first"]):
                    yield pa.RecordBatch.from_pylist([{"location": row["location"], "first": first, "text": text}], schema)

    schema = pa.schema([("location", pa.string()), ("first", pa.int64()), ("text", pa.string())])
    return run


def _pieces(chunks: _Chunks, number: int, in_quotes: bool, first: int):
    """Whole records that begin in the chunk, as (ordinal of the first one, text)."""
    begin, text = chunks.text(number)
    chunk_end, at = begin + len(text), 0
    if in_quotes:
        at = _REST.match(text).end()
    start, records = at, 0
    while at < len(text):
        found = _RECORD.match(text, at)
        while not found[1] and begin + len(text) < chunks.length:
            # The last record goes on beyond the chunk.
            text += chunks.source.read_at(min(READ_BYTES, chunks.length - begin - len(text)), begin + len(text))
            found = _RECORD.match(text, at)
        records += found.start(1) > at
        at = found.end()
        done = begin + at >= chunk_end
        if done or at - start >= PIECE_BYTES:
            yield first, text[start:at].decode()
            first, start, records = first + records, at, 0
        if done:
            return


def parse_large_files(files: DataFrame, keep: tuple[str, ...], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Records of ``files`` (location, size_bytes, utf8_ok and the columns ``keep``), as ``parse_records`` gives them.

    A record has to fit in a task's memory, a file does not.
    """
    valid = files.where("utf8_ok and size_bytes > 0")
    numbers = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(size_bytes - 1) div {chunk_bytes}")))
    tasks = files.sparkSession.sparkContext.defaultParallelism
    chunks = valid.select("location", numbers.alias("chunk")).repartition(tasks, "location", "chunk")
    placed = placed_chunks(chunks.mapInArrow(_scan_chunks(chunk_bytes), SCANNED))
    pieces = placed.repartition(tasks, "location", "chunk").mapInArrow(_read_pieces(chunk_bytes), "location string, first bigint, text string")
    records = pieces.select("location", "first", split_records(F.col("text")).alias("_data"))
    headers = (records.where((F.col("first") == 1) & (F.size("_data") > 0)).select("location", F.col("_data")[0].alias("_first_record"))
               .select("location", split_cells(F.col("_first_record")).alias("_header")))
    # One header for each file, and few files are this large.
    joined = records.join(F.broadcast(headers), "location").join(F.broadcast(valid.select("location", *keep)), "location")
    body = F.when(F.col("first") == 1, F.slice("_data", 2, F.greatest(F.size("_data") - 1, F.lit(0)))).otherwise(F.col("_data"))
    return bind_records(joined.select(*keep, "_header", body.alias("_data"), F.greatest("first", F.lit(2)).alias("_first")), keep)
