"""End-to-end load of landing arrivals into a warehouse.

Steps, each safe to repeat:

1. refresh the indicators if they are behind the committed loads;
2. fingerprint the arrivals and decide new / resume / duplicate (staged);
3. register new contents in the ledger as 'processando' (own commit);
4. archive every processed content byte for byte;
5. classify the records once (staged), then write new facts, quarantine rows,
   closed ledger rows and per-arrival outcomes, and commit them together;
6. recompute the overall indicator and the three marts from one snapshot of
   the facts, and publish one summary per arrival (own commit).

A stop after any write leaves only whole commits visible; running the load
again resumes unfinished contents under their original file ids.  Loads may
overlap: a load that finds another one's commit before its own decides again
which of its files and keys are new.
"""

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Optional
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.ids import row_key
from ledgerline.operators import marts
from ledgerline.plans.archive import write_archive
from ledgerline.plans.load import LoadOptions, LoadPlan
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import (
    DECISION_NEW,
    FACTS,
    LEDGER,
    MONEY_REVENUE,
    MONEY_TICKET,
    REJECTS,
)

OUTCOMES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("validas", T.IntegerType()),
    T.StructField("rejeitadas", T.IntegerType()),
    T.StructField("total", T.IntegerType()),
])

SUMMARIES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("duplicado", T.BooleanType()),
    T.StructField("validas", T.IntegerType()),
    T.StructField("rejeitadas", T.IntegerType()),
    T.StructField("faturamento_total", MONEY_REVENUE),
    T.StructField("quantidade_vendas", T.LongType()),
    T.StructField("ticket_medio", MONEY_TICKET),
    T.StructField("resumo", T.StringType()),
])

GOLD = T.StructType([
    T.StructField("mart", T.StringType()),
    T.StructField("chave", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("faturamento", MONEY_REVENUE),
    T.StructField("quantidade_vendas", T.LongType()),
    T.StructField("ticket_medio", MONEY_TICKET),
])


#: Commits after which it has to be decided again which files and keys are new.
DECIDING = ("register", "load", "correction")
#: Commits that change facts.
CHANGING = ("load", "correction")
#: Commits after which indicators have to be computed again.
INDICATING = (*CHANGING, "gold")


def fact_rows(valid: DataFrame, now: Column) -> DataFrame:
    """Typed valid records as rows of the fact table."""
    return valid.withColumns({"venda_sk": row_key(F.col("file_id"), F.col("linha_origem")), "ingested_at": now.cast("timestamp")}
                             ).select(*FACTS.fieldNames())


@dataclass
class LoadResult:
    load_commit: Optional[int]
    outcomes: DataFrame


class Loader:
    """One load of ``landing`` into ``warehouse``; call ``run()`` or the steps.

    Other loads may run at the same time, each with a ``Warehouse`` object of its own.
    """

    plan_type = LoadPlan
    write_archive = staticmethod(write_archive)

    def __init__(self, warehouse: Warehouse, landing: DataFrame, catalog: DataFrame,
                 archive_bucket: str = "arquivo-bruto", archive_root: str = None,
                 epoch: str = None, run_id: str = None, now: datetime = None, origem: str = None):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.landing = landing
        self.catalog = catalog
        self.epoch = epoch
        self.now = now or datetime.now(timezone.utc)
        self.run_id = run_id or str(uuid.uuid4())
        self.origem = origem
        self.archive_bucket = archive_bucket
        self.archive_root = archive_root or warehouse.path("archive", archive_bucket)
        self.plan: Optional[LoadPlan] = None
        self.archived: Optional[DataFrame] = None
        self.load_commit: Optional[int] = None
        #: The last commit that the plan's decisions take into account.
        self.seen = 0

    # -- steps -------------------------------------------------------------------

    def refresh_gold_if_behind(self) -> None:
        """Refresh the indicators, and publish the summaries, of loads that stopped before it."""
        with self.wh.turn():
            last, loads = self.wh.last_gold(), self.wh.commits(CHANGING)
            if self.wh.loads_without_summaries() or (loads and (last is None or last.seen < loads[-1])):
                self.refresh_gold()

    def prepare(self) -> LoadPlan:
        self.wh.begin()
        options = LoadOptions(
            processed_at=F.lit(self.now).cast("timestamp"),
            ingest_date=F.lit(self.now.date()),
            archive_bucket=self.archive_bucket,
            run_id=self.run_id,
            origem=self.origem,
        )
        snap = self.wh.snapshot()
        self.plan = self.plan_type(self.landing, snap.ledger, snap.facts, self.catalog, options)
        self.plan.stage = lambda df: self.wh.write_staging(df, "intermediate")
        self._decided(snap)
        return self.plan

    def _decided(self, snap) -> None:
        self.plan.use_staged(decisions=self.wh.write_staging(self.plan.decisions, "decisions"))
        self.seen = snap.seen

    def decide_again(self) -> None:
        """Take into account what other loads have committed since the last decisions."""
        snap = self.wh.snapshot()
        self.plan.renew(snap.ledger, snap.facts)
        self._decided(snap)

    def decide_again_if_overtaken(self, kinds) -> None:
        """Take into account commits of these kinds now, instead of when this load tries to commit."""
        if any(n > self.seen for n in self.wh.commits(kinds)):
            self.decide_again()

    def register(self) -> None:
        """Append 'processando' ledger rows for contents never registered."""
        plan = self.plan
        while not plan.decisions.where(F.col("decisao") == DECISION_NEW).isEmpty():
            reg = plan.registration().select(
                "sha256", "file_id", "original_name", "origem", "size_bytes", "received_at",
                F.lit(None).cast("string").alias("bronze_uri"), "flow_run_id", "status",
                F.lit(None).cast("int").alias("linhas_total"),
                F.lit(None).cast("int").alias("linhas_validas"),
                F.lit(None).cast("int").alias("linhas_rejeitadas"),
            )
            self.wh.write_part(reg.select(*LEDGER.fieldNames()), "ledger_events")
            number = self.wh.commit("register", self.seen, DECIDING)
            if number is not None:
                self.seen = number
                return
            self.decide_again()

    def archive(self) -> DataFrame:
        """Copy each processed content to its archive key; returns one row for each object."""
        self.archived = self.wh.write_staging(self.write_archive(self.plan.content_to_archive(), self.archive_root), "archive")
        return self.archived

    def load(self) -> None:
        """Write facts, quarantine rows, closed ledger rows and outcomes; commit.

        The records are parsed and classified once, while other loads do the same.  If
        another load commits first, only what is new is worked out again.
        """
        plan = self.plan
        self.decide_again_if_overtaken(CHANGING)
        plan.use_staged(classified=self.wh.write_staging(plan.classified_once(), "classified"))
        with self.wh.turn():
            self.decide_again_if_overtaken(DECIDING)
            now = F.lit(self.now).cast("timestamp")
            while self.load_commit is None:
                self.wh.write_part(fact_rows(plan.insert_if_absent(), now), "facts")

                new_rejects = plan.rejected_rows().select(
                    row_key(F.lit("quarantine"), F.col("file_id"), F.col("linha_origem")).alias("id"),
                    "file_id", "linha_origem", "payload_raw", "motivo", "detalhe", now.alias("rejected_at"),
                )
                self.wh.write_part(new_rejects.select(*REJECTS.fieldNames()), "rejects")

                closed = plan.ledger_after().join(plan.processed.select("sha256"), "sha256", "left_semi")
                self.wh.write_part(closed.select(*LEDGER.fieldNames()), "ledger_events")
                self.wh.write_part(plan.outcomes().select(*OUTCOMES.fieldNames()), "outcomes")
                self.load_commit = self.wh.commit("load", self.seen, DECIDING, epoch=self.epoch)
                if self.load_commit is None:
                    self.decide_again()
        plan.release()

    def refresh_gold(self) -> DataFrame:
        """Bring the indicators up to the last load and publish the summaries that are due.

        The partial sums per (branch, category, product) are kept with each
        refresh; the next refresh adds only the facts of loads committed since and
        takes off those withdrawn, so its cost follows the changes, not the whole table.
        """
        gold = None
        while gold is None:
            last, seen = self.wh.last_gold(), len(self.wh.log())
            if last is None:
                base = marts.base_aggregate(self.wh.snapshot().facts)
            else:
                changes = [n for n in self.wh.commits(CHANGING) if n > last.seen]
                added = marts.base_aggregate(self.wh.read_parts("facts", FACTS, changes))
                withdrawn = marts.base_aggregate(self.wh.read_parts("withdrawn_facts", FACTS, changes))
                base = marts.merge_bases(self.wh.gold_table("gold_base"), added, marts.negative_base(withdrawn))
            gold = self.publish_gold(base, seen)
        return gold

    def rebuild_gold(self) -> DataFrame:
        """Replace the stored indicators by ones computed from all facts, trusting
        no earlier sum; returns the rows that were wrong, with both values."""
        right = None
        while right is None:
            before, tables = self.wh.latest_gold(), self.wh.snapshot()
            right = self.publish_gold(marts.base_aggregate(tables.facts), tables.seen)
        return marts.changes(before, right) if before is not None else marts.changes(right.limit(0), right)

    def publish_gold(self, base: DataFrame, seen: Optional[int] = None) -> Optional[DataFrame]:
        """Store the indicators that follow from ``base``, the sums over all facts as of
        commit ``seen``, and a summary for each arrival of the loads that have none yet.
        Returns None if another load or refresh came first."""
        self.wh.begin()
        seen = len(self.wh.log()) if seen is None else seen
        due = [n for n in self.wh.loads_without_summaries() if n <= seen]
        base = self.wh.write_staging(base, "gold_base")
        self.wh.write_part(base, "gold_base")
        gold = self.wh.write_staging(marts.gold_from_base(base), "gold")
        self.wh.write_part(gold, "gold")
        if due:
            self.wh.write_part(summaries(self.wh.read_parts("outcomes", OUTCOMES, due), gold), "summaries")
        return gold if self.wh.commit("gold", seen, INDICATING, summarised=due) else None

    # -- whole run -----------------------------------------------------------------

    def run(self) -> LoadResult:
        self.refresh_gold_if_behind()
        if self.epoch is not None and self.epoch in self.wh.committed_epochs():
            return LoadResult(None, self.spark.createDataFrame([], OUTCOMES))
        self.prepare()
        self.register()
        self.archive()
        self.load()
        self.refresh_gold_if_behind()
        return LoadResult(self.load_commit, self.wh.read_parts("outcomes", OUTCOMES, [self.load_commit]))


def summaries(outcomes: DataFrame, gold: DataFrame) -> DataFrame:
    """One summary per arrival with the overall indicators as of the end of the load."""
    # The overall indicator is exactly one row: read it once and attach it as literals.
    row = gold.where(F.col("mart") == "geral").select("faturamento", "quantidade_vendas", "ticket_medio").first()
    joined = outcomes.select(
        "*",
        F.lit(row["faturamento"]).cast(MONEY_REVENUE).alias("faturamento_total"),
        F.lit(row["quantidade_vendas"]).cast("bigint").alias("quantidade_vendas"),
        F.lit(row["ticket_medio"]).cast(MONEY_TICKET).alias("ticket_medio"),
    )
    dup = F.col("status") == "duplicado"
    validas = F.coalesce(F.when(dup, F.lit(0)).otherwise(F.col("validas")), F.lit(0)).cast("int")
    rejeitadas = F.coalesce(F.when(dup, F.lit(0)).otherwise(F.col("rejeitadas")), F.lit(0)).cast("int")
    text = F.format_string(
        "**%s**\n\n- file_id: `%s`\n- duplicado: %s\n- válidas: %d\n- rejeitadas: %d\n"
        "- faturamento total: %s\n- vendas: %d\n- ticket médio: %s",
        F.col("path"), F.col("file_id"), dup.cast("string"), validas, rejeitadas,
        F.col("faturamento_total").cast("string"), F.col("quantidade_vendas"),
        F.col("ticket_medio").cast("string"),
    )
    return joined.select(
        "path", "modification_time", "file_id", dup.alias("duplicado"), validas.alias("validas"),
        rejeitadas.alias("rejeitadas"), "faturamento_total", "quantidade_vendas", "ticket_medio",
        text.alias("resumo"),
    )
