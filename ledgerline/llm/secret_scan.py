"""Find secrets in every version of every text, scanning each content once.

Contents are addressed by their SHA-256.  A ledger holds which content was
scanned under which version of which rule and what was found.  A scan reads only
the pairs that the ledger lacks; findings are then joined to all paths with that
content.  All work is done by SQL functions.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import scratch_folder


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    #: Found in every text that has a finding; cheaper than the spans.
    hint: str


NAMES = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: A line break, also as it is written in a quoted string.
BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+"
#: A key up to its END line.  Where that is missing, the header fields and base64 lines that follow;
#: a long run of base64 counts wherever it stands.
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:(?:(?:{BREAK}[A-Z][A-Za-z-]*+:[^\r\n\\]*+)++{BREAK})?+"
    rf"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{{40,}}+|{BREAK}[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|$)))++)?+)")
#: In the order in which findings at the same place are listed.
RULES = [
    Rule("assign", 1, NAMES + "([A-Za-z0-9+/_.=-]+)", 2, 12, NAMES + "[A-Za-z0-9+/_.=-]{12}"),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 18, "AKIA[A-Z0-9]{14}"),
    Rule("hex", 1, "[0-9a-f]{16,}", 0, 16, "[0-9a-f]{16}"),
    Rule("private_key", 2, PRIVATE_KEY, 0, 1, "PRIVATE KEY-----"),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ"),
]
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string>>"
LEDGER = f"blob string, scanned array<string>, spans {SPANS}"


def rule_spans(text: Column, rule: Rule, kind_no: int) -> Column:
    """The places of a rule's matches, leftmost first and not overlapping.

    Splitting by the pattern gives the texts between the matches; their lengths
    and those of the matches add up to the places.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches))
    parts = F.arrays_zip(gaps.alias("gap"), matches.alias("whole"), values.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(rule.hint), F.aggregate(parts, empty, add)["found"]).otherwise(F.array().cast(SPANS))


def scan_contents(versions: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """New ledger rows (blob, scanned, spans) for contents of ``versions`` (text).

    ``scanned`` lists the rule versions that were applied, as kind@version.
    Contents that ``ledger`` has under all current versions are left out; others
    are read under the missing ones only.  A null text counts as empty.
    """
    blobs = (versions.select(F.coalesce("text", F.lit("")).alias("text"))
             .groupBy(F.sha2("text", 256).alias("blob")).agg(F.first("text").alias("text")))
    names = [f"{r.kind}@{r.version}" for r in rules]
    known = F.array().cast("array<string>")
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
        known = F.coalesce("seen", known)
    missing = F.array_except(F.array(*map(F.lit, names)), known)
    found = [F.when(F.array_contains("scanned", name), rule_spans(F.col("text"), rule, no)).otherwise(F.array().cast(SPANS))
             for no, (name, rule) in enumerate(zip(names, rules))]
    return (blobs.withColumn("scanned", missing).where(F.size("scanned") > 0)
            .select("blob", "scanned", F.array_sort(reduce(F.concat, found)).alias("spans")))


def extend_ledger(versions: DataFrame, path: str, rules: list[Rule] = RULES) -> DataFrame:
    """The ledger kept at ``path`` after a scan of what it lacks of ``versions`` (text).

    The first scan makes it.  A later one reads only new contents, and old ones under
    new rule versions.  Two scans at once may both add a content; findings stay right
    as long as the ledger is read through ``find_secrets``.
    """
    kept = versions.sparkSession.read.schema(LEDGER)
    try:
        ledger = kept.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan_contents(versions, ledger, rules).write.mode("append").parquet(path)
    return kept.parquet(path)


def find_secrets(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``versions`` with ``spans``: what ``ledger`` has found in each row's content, in order.

    Repeated rows each get the spans; a column of that name is replaced.
    """
    found = (ledger.where(F.size("spans") > 0).groupBy(F.col("blob").alias("_blob"))
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    content = F.sha2(F.coalesce("text", F.lit("")), 256)
    return (versions.drop("spans").withColumn("_content", content).join(found, F.col("_content") == F.col("_blob"), "left")
            .drop("_content", "_blob").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, from a new ledger in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, extend_ledger(docs, scratch_folder(spark)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each secret replaced by its kind in brackets.

    ``n_chars``, if there is such a column, becomes the new length.  Other columns
    stay as they are, whatever their names.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "text")
    found = find_secrets(rows, scan_contents(docs))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], between, mark).alias("out"))

    masked = F.aggregate("spans", start, cut, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.withColumn("text", text).select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))
