"""Small files that are written once and never replaced, also by writers at the same time."""

import os
import uuid

from pyspark.sql import SparkSession


class MarkerFolder:
    """Text files by name in one folder; of several writers of a name exactly one succeeds.

    A text is first written under another name.  It then gets its own name by a hard
    link on local and mounted file systems and by a rename elsewhere; neither replaces a
    file on file systems with atomic renames, such as HDFS.  S3 has none, so writers on S3
    must not overlap.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._local = self._folder.toUri().getPath() if self._fs.getUri().getScheme() == "file" else None

    def create(self, name: str, text: str) -> bool:
        """Write ``name`` unless it is there; says whether it did."""
        draft = f".{uuid.uuid4().hex}"
        if self._local:
            os.makedirs(self._local, exist_ok=True)
            source, target = (os.path.join(self._local, n) for n in (draft, name))
            with open(source, "x", encoding="utf-8") as out:
                out.write(text)
            try:
                os.link(source, target)
                return True
            except FileExistsError:
                return False
            finally:
                os.unlink(source)
        source, target = (self._jvm.org.apache.hadoop.fs.Path(self._folder, n) for n in (draft, name))
        out = self._fs.create(source, False)
        out.write(bytearray(text.encode()))
        out.close()
        if not self._fs.exists(target) and self._fs.rename(source, target):
            return True
        self._fs.delete(source, False)
        return False

    def read(self, name: str) -> str | None:
        """The text of ``name``, or None if there is none."""
        if self._local:
            try:
                with open(os.path.join(self._local, name), encoding="utf-8") as source:
                    return source.read()
            except FileNotFoundError:
                return None
        path = self._jvm.org.apache.hadoop.fs.Path(self._folder, name)
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
