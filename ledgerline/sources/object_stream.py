"""Landed objects as a stream: every put once, whatever the object's name, size or time.

Object stores list what is there, not what is new, and an object may show up after
others with a later time.  So the stream keeps a log: whenever it finds objects that
it has not listed before, or with another time or size, it writes them down as the
next entry of the log.  Offsets are numbers of log entries.  A restarted stream reads
the log first, so it neither loses an object nor takes one twice.
"""

import hashlib
import json
import uuid
from dataclasses import dataclass

import pyarrow.fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ledgerline.sources.objects import ARRIVALS, filesystem, read_objects

FORMAT = "landed_objects"
#: A task takes at most this many objects, and stops earlier when they hold this many bytes.
OBJECTS_OF_TASK = 10_000
BYTES_OF_TASK = 128 << 20


@dataclass
class ObjectGroup(InputPartition):
    """Objects that one task reads."""

    entries: list


class LandedObjectReader(DataSourceStreamReader):
    """Lists ``root`` for each micro-batch.  About 100 bytes for each object in it are kept in memory."""

    def __init__(self, root: str, log: str, scheme: str):
        self.root, self.log, self.scheme = root, log, scheme
        self.known: set[bytes] = set()
        self.entries = 0

    def _file(self, entry: int) -> tuple[pyarrow.fs.FileSystem, str]:
        files, folder = filesystem(self.log)
        return files, f"{folder}/{entry:010d}.json"

    def _logged(self, entry: int) -> list[dict] | None:
        files, path = self._file(entry)
        if files.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
            return None
        with files.open_input_stream(path) as source:
            return json.loads(source.read())

    @staticmethod
    def _identity(found: dict) -> bytes:
        return hashlib.blake2b(json.dumps([found["path"], found["modified_ns"], found["size"]]).encode(), digest_size=16).digest()

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        while (logged := self._logged(self.entries + 1)) is not None:
            self.known.update(map(self._identity, logged))
            self.entries += 1
        files, base = filesystem(self.root)
        listed = files.get_file_info(pyarrow.fs.FileSelector(base, allow_not_found=True, recursive=True))
        found = ({"path": i.path, "modified_ns": i.mtime_ns, "size": i.size} for i in listed if i.type == pyarrow.fs.FileType.File)
        new = [f for f in found if self._identity(f) not in self.known]
        if new:
            files, path = self._file(self.entries + 1)
            files.create_dir(path.rsplit("/", 1)[0], recursive=True)
            draft = f"{path}.{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as out:
                out.write(json.dumps(new).encode())
            files.move(draft, path)
            self.known.update(map(self._identity, new))
            self.entries += 1
        return {"entry": self.entries}

    def partitions(self, start: dict, end: dict) -> list[ObjectGroup]:
        groups, held = [[]], 0
        for entry in range(start["entry"] + 1, end["entry"] + 1):
            for found in self._logged(entry):
                if groups[-1] and (held + found["size"] > BYTES_OF_TASK or len(groups[-1]) == OBJECTS_OF_TASK):
                    groups.append([])
                    held = 0
                groups[-1].append(found)
                held += found["size"]
        return [ObjectGroup(g) for g in groups if g]

    def read(self, partition: ObjectGroup):
        yield from read_objects(self.root, self.scheme, partition.entries)


class LandedObjectSource(DataSource):
    """``spark.readStream.format("landed_objects")`` with the options ``root`` (the landing folder),
    ``log`` (a folder of the stream's own, kept between restarts) and ``scheme``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return ARRIVALS

    def streamReader(self, schema) -> LandedObjectReader:
        return LandedObjectReader(self.options["root"], self.options["log"], self.options.get("scheme", "s3a://"))
