"""Loads of files that are too large to be a row: hashed, archived and parsed in chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import base_name, origin_from_name
from ledgerline.operators.joins import PARSED_BYTES
from ledgerline.plans.archive import copy_to_archive
from ledgerline.plans.ingest import Loader
from ledgerline.plans.load import RECORD_KEYS, LoadPlan
from ledgerline.sources.large_files import fingerprint_files, parse_large_files


class LargeFilePlan(LoadPlan):
    """A load of arrivals that have a ``location`` in place of their content."""

    def fingerprint(self, landing: DataFrame) -> DataFrame:
        name = base_name(F.col("path"))
        return fingerprint_files(landing.select("path", "modification_time", "location")).select(
            "path", "modification_time", "location", name.alias("original_name"), origin_from_name(name).alias("origem"),
            "sha256", "size_bytes", "utf8_ok")

    def processed_files(self) -> DataFrame:
        """The processed arrivals with their locations."""
        places = self._fp.select("path", "modification_time", "sha256", "location").distinct()
        return self.processed.join(places, ["path", "modification_time", "sha256"])

    def content_to_archive(self) -> DataFrame:
        return self.archive_paths().join(self.processed_files().select("sha256", "location"), "sha256")

    def record_tasks(self) -> int:
        size = self.processed.agg(F.sum("size_bytes")).first()[0] or 0
        return max(self.arrived.sparkSession.sparkContext.defaultParallelism, size // PARSED_BYTES + 1)

    def records(self) -> DataFrame:
        return parse_large_files(self.processed_files(), RECORD_KEYS)


class LargeFileLoader(Loader):
    """Loads arrivals given by path, modification_time and ``location``, where tasks can open the object.

    Everything else is as in ``Loader``; a task's memory does not grow with the files.
    """

    plan_type = LargeFilePlan
    write_archive = staticmethod(copy_to_archive)
