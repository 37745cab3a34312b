"""Landed objects read from a folder or bucket, as rows of landing arrivals.

Spark's own file source skips names that begin with ``_`` or ``.``, but every
landed object counts, so tasks list and read them through PyArrow's file systems
(local paths, HDFS, S3 and others).
"""

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

ENTRIES = "path string, is_folder boolean, modified_ns bigint"
ARRIVALS = "path string, modification_time timestamp, length bigint, content binary"
#: Folders are listed by separate tasks down to this depth; the tasks below it list whole trees.
LISTED_LEVELS = 3
#: Objects of one result batch take about this many bytes, or one object.
BATCH_BYTES = 4 << 20


def filesystem(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """A PyArrow file system and base path for a local path or a URI."""
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if "://" in root:
        return pyarrow.fs.FileSystem.from_uri(root)
    return pyarrow.fs.LocalFileSystem(), root.rstrip("/")


def _list(root: str, whole_trees: bool):
    """Replace folders by what is in them and pass files on."""
    def run(batches):
        files, _ = filesystem(root)
        for batch in batches:
            found = []
            for entry in batch.to_pylist():
                if not entry["is_folder"]:
                    found.append(entry)
                    continue
                for info in files.get_file_info(pyarrow.fs.FileSelector(entry["path"], recursive=whole_trees)):
                    folder = info.type == pyarrow.fs.FileType.Directory
                    if not (folder and whole_trees):
                        found.append({"path": info.path, "is_folder": folder, "modified_ns": info.mtime_ns})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("path", pa.string()), ("is_folder", pa.bool_()), ("modified_ns", pa.int64())]))
    return run


def read_objects(root: str, scheme: str, entries):
    """Batches of arrivals for objects given by ``path`` and ``modified_ns``."""
    schema = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", "UTC")), ("length", pa.int64()), ("content", pa.binary())])
    files, base = filesystem(root)
    held, size = [], 0
    for entry in entries:
        with files.open_input_stream(entry["path"]) as source:
            content = source.read()
        held.append({"path": scheme + entry["path"][len(base):].lstrip("/"), "length": len(content), "content": content,
                     "modification_time": (entry["modified_ns"] or 0) // 1_000_000 * 1000})
        size += len(content)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def landed_objects(spark: SparkSession, root: str, scheme: str = "s3a://") -> DataFrame:
    """Every object under ``root``, empty ones and any name included, as landing arrivals.

    ``path`` is ``scheme`` and the object's path below ``root``; times are in whole
    milliseconds.  Each use of the result lists and reads the folder again.
    """
    tasks = spark.sparkContext.defaultParallelism
    found = spark.createDataFrame([(filesystem(root)[1], True, None)], ENTRIES)
    for whole_trees in [False] * LISTED_LEVELS + [True]:
        found = found.mapInArrow(_list(root, whole_trees), ENTRIES).repartition(tasks)
    return found.mapInArrow(lambda batches: read_objects(root, scheme, (e for b in batches for e in b.to_pylist())), ARRIVALS)
