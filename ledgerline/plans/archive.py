"""Byte-for-byte copies of processed contents at their content-addressed keys.

Spark has no writer for raw binary objects, so each task writes its rows'
bytes with PyArrow's filesystem layer (local, HDFS, S3, GCS).  A copy is
written to a temporary name and moved into place; an existing object of the
same size under the same content-addressed key is left as is, so rewriting is
harmless.
"""

import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.objects import filesystem

COPY_BYTES = 8 << 20
RESULT_SCHEMA = "bronze_uri string, sha256 string, size_bytes bigint"


def _write_rows(root: str):
    def write(rows):
        files, base = filesystem(root)
        for row in rows:
            target = f"{base.rstrip('/')}/{row.archive_key}"
            info = files.get_file_info(target)
            if info.type != pyarrow.fs.FileType.File or info.size != len(row.content):
                files.create_dir(target.rsplit("/", 1)[0], recursive=True)
                draft = f"{target}.{uuid.uuid4().hex}.tmp"
                with files.open_output_stream(draft) as out:
                    out.write(row.content)
                files.move(draft, target)
                info = files.get_file_info(target)
            yield row.bronze_uri, row.sha256, info.size

    return write


def write_archive(contents: DataFrame, root: str) -> DataFrame:
    """Write each content at ``root/<archive_key>`` and return one row per object:
    bronze_uri, sha256 and the byte size found at the target after writing.

    ``contents`` has sha256, archive_key, bronze_uri and content.  Repeated rows
    write the same bytes to the same object and count as one.
    """
    # Rows of an RDD reach Python a few megabytes at a time.  An Arrow batch would hold
    # thousands of files, so a worker's memory would grow with them.
    rows = contents.select("sha256", "archive_key", "bronze_uri", "content").rdd
    written = contents.sparkSession.createDataFrame(rows.mapPartitions(_write_rows(root)), RESULT_SCHEMA)
    return written.groupBy("bronze_uri", "sha256").agg(F.max("size_bytes").alias("size_bytes"))


def copy_to_archive(objects: DataFrame, root: str) -> DataFrame:
    """As ``write_archive``, for objects given by ``location``; copied piece by piece."""
    def run(batches):
        target_files, base = filesystem(root)
        for batch in batches:
            sizes = []
            for key, location in zip(batch.column("archive_key").to_pylist(), batch.column("location").to_pylist()):
                source_files, path = filesystem(location)
                target = f"{base.rstrip('/')}/{key}"
                draft = f"{target}.{uuid.uuid4().hex}.tmp"
                target_files.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with source_files.open_input_stream(path) as source, target_files.open_output_stream(draft) as out:
                    while part := source.read(COPY_BYTES):
                        out.write(part)
                target_files.move(draft, target)
                sizes.append(target_files.get_file_info(target).size)
            yield pa.RecordBatch.from_arrays([batch.column("bronze_uri"), batch.column("sha256"), pa.array(sizes, pa.int64())],
                                             ["bronze_uri", "sha256", "size_bytes"])

    return objects.select("sha256", "archive_key", "bronze_uri", "location").mapInArrow(run, RESULT_SCHEMA)


def read_archive_object(root: str, key: str) -> bytes:
    """Bytes of one archived object (for audits and tests)."""
    fs, base = filesystem(root)
    with fs.open_input_stream(f"{base.rstrip('/')}/{key}") as f:
        return f.read()
