"""Write pages to web archives (WARC) and read them back.

An archive is a ``.warc.zst`` file: a skippable frame holds a Zstandard dictionary
made from the archive's own records, and every record is a frame of its own
compressed with it, so that records can be read one by one.  Payloads that were
archived before are written as revisit records.
"""

import base64
import hashlib
import re
import struct
import uuid

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import scratch_folder, stored

#: Shorter payloads are always written in full.
REVISIT_BYTES = 1000
#: An archive ends with the record that reaches this size, so the records of one fit in memory.
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is made from pieces of records, taken evenly from the whole archive up to this size.
SAMPLE_BYTES = 4 << 20
PIECE_BYTES = 128 << 10
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, n_records bigint, n_bytes bigint"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and plain path of a path or URI that all executors can reach."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path) if "://" in path else (pyarrow.fs.LocalFileSystem(), path)


def record(page: dict) -> bytes:
    """A WARC record.  The page's id is in the record id, so that it can be read back."""
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    kind, payload = ("revisit", b"") if page["refers_to"] is not None else ("response", page["html"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    uri = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page['page_id']}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def training_sample(records: list[bytes]) -> list[bytes]:
    """Pieces of the records, or all of them if they are small enough together."""
    total = sum(map(len, records))
    wanted = min(SAMPLE_BYTES, total)
    sample, size, seen = [], 0, 0
    for r in records:
        for at in range(0, len(r), PIECE_BYTES):
            length = min(PIECE_BYTES, len(r) - at)
            seen += length
            if (size + length) * total <= seen * wanted:
                sample.append(r[at:at + length])
                size += length
    return sample


def write_archive(records: list[bytes], out) -> int:
    """Write one archive to the open stream ``out``; its bytes."""
    sample = training_sample(records)
    size = sum(map(len, sample))
    try:
        made = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(size // 8, 256)), sample)
    except zstandard.ZstdError:  # too few or too short records to learn from
        made = zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES] or b"WARC/1.1", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = made.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compress = zstandard.ZstdCompressor(dict_data=made, level=3).compress
    total = 8 + len(content)
    for r in records:
        frame = compress(r)
        out.write(frame)
        total += len(frame)
    return total


def read_archive(data: bytes):
    """The records of an archive, one after the other."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    rest = memoryview(data)[8 + size:]
    while len(rest):
        one = reader.decompressobj()
        yield one.decompress(rest)
        rest = rest[len(rest) - len(one.unused_data):]


def read_record(data: bytes) -> dict:
    """The fields of RECORD; of a revisit, size and digest are those of the full payload and payload is null."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(digits[0]) if (digits := re.findall(r"-?\d+", fields.get(name, ""))) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload,
    }


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder``; one row per archive.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the largest
    id is written in full and the others refer to it.  A null page has an empty
    payload.  A task that runs again writes files of new names, and only the files
    in the returned table count.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    named = pages.select("page_id", "url", html.alias("html")).withColumns({
        "payload_bytes": F.octet_length("html").cast("bigint"), "payload_digest": F.sha1("html")})
    latest = (named.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy(F.col("payload_digest").alias("_digest"))
              .agg(F.max("page_id").alias("_latest"), F.count("*").alias("_n")).where("_n > 1"))
    marked = (named.join(latest, F.col("payload_digest") == F.col("_digest"), "left")
              .withColumn("refers_to", F.when(F.col("_latest") != F.col("page_id"), F.col("_latest")))
              .withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))).drop("_digest", "_latest", "_n"))

    def run(batches):
        files, root = filesystem(folder)
        files.create_dir(root, recursive=True)

        def archive(records):
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(path) as out:
                size = write_archive(records, out)
            return pa.RecordBatch.from_pydict({"path": [path], "n_records": [len(records)], "n_bytes": [size]})

        held, size = [], 0
        for batch in batches:
            for page in batch.to_pylist():
                held.append(record(page))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive(held)
                    held, size = [], 0
        if held:
            yield archive(held)

    return stored(marked.mapInArrow(run, MANIFEST))


def read_pages(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives that ``write_pages`` has listed, as RECORD."""
    def run(batches):
        files, _ = filesystem(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held = []
                with files.open_input_stream(path) as source:
                    for data in read_archive(source.read()):
                        held.append(read_record(data))
                        if len(held) == 500:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    spread = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives and describe each record."""
    target = scratch_folder(spark)
    archives = write_pages(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_pages(archives, target).drop("url", "payload")
