"""The stored tables of the loader and the commit protocol that keeps the
ledger, facts and quarantine consistent.

Layout under a root folder (any Hadoop-compatible URI):

* ``manifest/``                   the folder of the base tables the warehouse starts from
* ``commits/<number>.json``       one marker for each commit, written last and never replaced
* ``<table>/attempt=<id>/``       the part of a table that one attempt wrote
* ``staging/<id>/<name>/``        intermediates written once to cut lineage

The tables are ledger_events, facts, rejects, outcomes, summaries, gold and
gold_base; withdrawn_facts and withdrawn_rejects hold rows that a correction took back.  A commit's marker names the attempt whose parts it publishes, so what
a stopped load has left behind never becomes visible.

Loads may overlap.  Each works on the tables as of some commit and then tries to
publish the next one.  Of several writers only one gets a number.  The others see
what it has changed: if that bears on their own results, they make these again
from the new tables, else they take the next number.  Writers in one process take
turns for this last part, so that they rarely make results in vain.
"""

import json
import threading
import uuid
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import List, Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import FACTS, LEDGER, REJECTS
from ledgerline.sources.markers import MarkerFolder
from ledgerline.sources.tables import read_table


@dataclass(frozen=True)
class Commit:
    """What one marker says."""

    number: int
    kind: str
    attempt: str
    tables: List[str]
    #: The last commit whose tables this one was made from.
    seen: int
    epoch: Optional[str] = None
    #: The loads whose summaries this commit publishes.
    summarised: List[int] = field(default_factory=list)
    created_at: str = ""


@dataclass
class Snapshot:
    """Tables as of a commit."""

    ledger: DataFrame
    facts: DataFrame
    rejects: DataFrame
    seen: int


#: By root folder, what the writers of this process hold while it is their turn.
_TURNS = defaultdict(threading.RLock)


class Warehouse:
    """Reader and writer of the loader's tables under ``root``; one object for each load at a time."""

    def __init__(self, spark: SparkSession, root: str, base_folder: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_folder = base_folder
        self.markers = MarkerFolder(spark, self.path("commits"))
        self._log: List[Commit] = []
        self.begin()

    # -- creation ------------------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, root: str, base_folder: str) -> "Warehouse":
        """Start a warehouse on top of the ledger, facts and quarantine stored in
        ``base_folder``.  The base tables are read in place, never copied."""
        wh = cls(spark, root, base_folder)
        spark.createDataFrame([(base_folder,)], "base_folder string").write.mode("overwrite").parquet(
            wh.path("manifest"))
        return wh

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        base = spark.read.parquet(f"{root.rstrip('/')}/manifest").first()["base_folder"]
        return cls(spark, root, base)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- commits ---------------------------------------------------------------

    def begin(self) -> None:
        """Start a new attempt: parts written before it and not committed stay invisible."""
        self.attempt = uuid.uuid4().hex
        self._written: List[str] = []

    def turn(self) -> threading.RLock:
        """To be held (``with``) while a commit's results are made; other processes don't see it."""
        return _TURNS[self.root]

    def log(self) -> List[Commit]:
        """All commits; number N stands at N - 1.  Reads only the markers that are new."""
        while (text := self.markers.read(f"{len(self._log) + 1:010d}.json")) is not None:
            self._log.append(Commit(**json.loads(text)))
        return list(self._log)

    def commits(self, kinds=None) -> List[int]:
        """Committed numbers (of the given kinds), ascending."""
        return [c.number for c in self.log() if not kinds or c.kind in kinds]

    def committed_epochs(self) -> List[str]:
        return sorted({c.epoch for c in self.log() if c.epoch is not None})

    def commit(self, kind: str, seen: int, conflicts=(), epoch: Optional[str] = None, summarised=()) -> Optional[int]:
        """Publish what this attempt has written and return the commit's number.

        Publishes nothing and returns None if a commit of a kind in ``conflicts`` has
        come after ``seen``, the last one that the written parts take into account.
        """
        while True:
            log = self.log()
            if any(c.kind in conflicts for c in log[seen:]):
                self.begin()
                return None
            made = Commit(len(log) + 1, kind, self.attempt, self._written, seen, epoch, list(summarised),
                          datetime.now(timezone.utc).isoformat())
            if self.markers.create(f"{made.number:010d}.json", json.dumps(vars(made))):
                self.begin()
                return made.number

    # -- tables ------------------------------------------------------------------

    def write_part(self, df: DataFrame, table: str) -> None:
        """Write this attempt's part of a table."""
        df.write.mode("overwrite").parquet(self.path(table, f"attempt={self.attempt}"))
        self._written.append(table)

    def write_staging(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate once and read it back, cutting its lineage."""
        target = self.path("staging", uuid.uuid4().hex, name)
        df.write.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def _parts(self, table: str, commits) -> List[Commit]:
        wanted = set(commits)
        return [c for c in self.log() if c.number in wanted and table in c.tables]

    def read_parts(self, table: str, schema, commits: List[int]) -> DataFrame:
        """Rows of a table that the given commits have published."""
        parts = self._parts(table, commits)
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(self.path(table, f"attempt={c.attempt}") for c in parts))

    def numbered_parts(self, table: str, schema, seen: int) -> DataFrame:
        """Rows of a table as of commit ``seen``, with the number of the ``commit`` that published them."""
        parts = self._parts(table, range(1, seen + 1))
        if not parts:
            return self.spark.createDataFrame([], schema).withColumn("commit", F.lit(0))
        # The numbers are metadata: one small row for each commit.
        numbers = self.spark.createDataFrame([(c.attempt, c.number) for c in parts], "attempt string, commit int")
        rows = (self.spark.read.schema(T.StructType(schema.fields + [T.StructField("attempt", T.StringType())]))
                .option("basePath", self.path(table)).parquet(*(self.path(table, f"attempt={c.attempt}") for c in parts)))
        return rows.join(F.broadcast(numbers), "attempt").drop("attempt")

    def exists(self, path: str) -> bool:
        """Whether a written dataset is present at ``path`` (its _SUCCESS marker)."""
        try:
            self.spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
            return True
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return False
            raise

    def snapshot(self) -> Snapshot:
        """Ledger, facts and quarantine as of the last commit.

        The ledger is the base ledger overlaid by ledger events, the latest
        event per content winning; facts and rejects are the base rows plus
        every committed part, less what was withdrawn.
        """
        seen = len(self.log())
        base_ledger = read_table(self.spark, self.base_folder, "file_ledger").withColumn("commit", F.lit(0))
        ledger_all = base_ledger.unionByName(self.numbered_parts("ledger_events", LEDGER, seen))
        cols = LEDGER.fieldNames()
        latest = ledger_all.groupBy("sha256").agg(
            F.max_by(F.struct(*[c for c in cols if c != "sha256"]), F.col("commit")).alias("_row"))
        ledger = latest.select("sha256", "_row.*").select(*cols)
        return Snapshot(ledger, self._current("sale_facts", "facts", FACTS, seen), self._current("sale_rejects", "rejects", REJECTS, seen), seen)

    def _current(self, base: str, table: str, schema: T.StructType, seen: int) -> DataFrame:
        """The base rows and those of all commits up to ``seen``, less those that a later commit has withdrawn."""
        rows, commits = read_table(self.spark, self.base_folder, base), range(1, seen + 1)
        if not self._parts(f"withdrawn_{table}", commits):
            return rows.unionByName(self.read_parts(table, schema, commits))
        record = ["file_id", "linha_origem"]
        withdrawn = self.numbered_parts(f"withdrawn_{table}", schema, seen).groupBy(*record).agg(F.max("commit").alias("_until"))
        numbered = rows.withColumn("commit", F.lit(0)).unionByName(self.numbered_parts(table, schema, seen))
        return (numbered.join(withdrawn, record, "left").where("_until is null or commit >= _until")
                .select(*schema.fieldNames()))

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        """All committed parts of an output table (outcomes, summaries)."""
        return self.read_parts(name, schema, self.commits())

    # -- indicators -----------------------------------------------------------------

    def last_gold(self) -> Optional[Commit]:
        """The commit that holds the current indicators."""
        return next((c for c in reversed(self.log()) if c.kind == "gold"), None)

    def gold_table(self, name: str) -> Optional[DataFrame]:
        """The current ``gold`` or ``gold_base`` table."""
        last = self.last_gold()
        return self.spark.read.parquet(self.path(name, f"attempt={last.attempt}")) if last else None

    def latest_gold(self) -> Optional[DataFrame]:
        return self.gold_table("gold")

    def loads_without_summaries(self) -> List[int]:
        log = self.log()
        done = {n for c in log for n in c.summarised}
        return [c.number for c in log if c.kind == "load" and c.number not in done]
