"""Join documents whose sets of word shingles are alike, through a token-group matrix.

Documents that share a sketch bucket may be alike.  Verified links with buckets'
leaders partition them into groups of similar documents.  The matrix holds each
group's token union: a document that meets a group in a bucket opens it, and is
compared with its members, only if it shares enough tokens with the union.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.membership import bit_map, has, place
from ledgerline.llm.own_ids import with_own_id
from ledgerline.llm.scratch import stored
from ledgerline.llm.words import MIX, Words, blocks, whole_windows, window_hashes

SHINGLE_WORDS = 5
#: Two documents link when they share so many percent of their joint shingles.
MIN_PERCENT = 80
#: Documents just at that limit miss each other in all buckets once in two million pairs;
#: those that share a quarter of their shingles meet once in eighty.
BANDS, BAND_ROWS = 48, 6
#: Members of a group that are held in memory together; larger groups are split.
GROUP_MEMBERS = 200


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, ascending within each text, and where each text's begin.

    Upper-case A-Z count as lower-case.  A text with fewer words than a shingle has
    all its words as its one shingle; one without words has none.
    """
    words = Words([t.lower() for t in texts])
    hashes, counts = words.hashes(), words.counts()
    whole = whole_windows(words, SHINGLE_WORDS)
    values = [window_hashes(hashes, SHINGLE_WORDS)[whole]]
    owner = [words.text_of_word()[:len(whole)][whole]]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        values.append(window_hashes(hashes, n)[words.first[short]] + np.uint64(n) if len(short) else values[0][:0])
        owner.append(short)
    owner = np.concatenate(owner)
    by_text = np.argsort(owner, kind="stable")
    values, owner = np.concatenate(values)[by_text], owner[by_text]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    distinct = np.ones(len(values), bool)
    distinct[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[distinct], np.searchsorted(owner[distinct], np.arange(len(texts) + 1))


def bucket_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """BANDS bucket keys for each non-empty set: each joins the smallest hashes of BAND_ROWS orders."""
    starts = first[:-1][np.diff(first) > 0]
    orders = np.random.default_rng(5).integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for i, order in enumerate(orders if len(starts) else ()):
        keys[:, i % BANDS] = keys[:, i % BANDS] * np.uint64(MIX) + np.minimum.reduceat(values * order, starts) + np.uint64(i)
    return keys.view(np.int64)


def _sketch(batches):
    for batch in batches:
        for row, texts in blocks(batch.column("text")):
            values, first = shingle_sets(texts)
            sizes = np.diff(first)
            data = memoryview(values).cast("B") if len(values) else b""
            digests = [xxhash.xxh3_128_digest(data[8 * a:8 * b]) if b > a else None for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            keys = iter(bucket_keys(values, first))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(row, len(texts)), "n_shingles": sizes, "digest": pa.array(digests, pa.binary()),
                "keys": pa.array([next(keys) if n else None for n in sizes.tolist()], pa.list_(pa.int64()))})


def _sets(wanted):
    """Shingle sets of the documents whose bit is set in ``wanted``."""
    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(has(wanted.value, batch.column("place").to_numpy())))
            for row, texts in blocks(batch.column("text")):
                values, first = shingle_sets(texts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(row, len(texts)),
                    "shingles": pa.array([values[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())})
    return run


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Do two sets share at least MIN_PERCENT of their union?"""
    if 100 * min(len(x), len(y)) < MIN_PERCENT * max(len(x), len(y)):
        return False
    both = _shared(x, y)
    return 100 * both >= MIN_PERCENT * (len(x) + len(y) - both)


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    """How many of the ascending ``x`` are in the ascending ``y``."""
    if not len(y):
        return 0
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    return int((y[at] == x).sum())


def _open_groups(batches):
    """Links of queries with members of other components, one for each; rows come by group, members before queries."""
    group, members, union = None, [], None
    for batch in batches:
        links = []
        for key, part, query, doc, component, data in zip(*(c.to_pylist() for c in batch.columns)):
            if (key, part) != group:
                group, members, union = (key, part), [], None
            tokens = np.frombuffer(data, np.uint64)
            if not query:
                members.append((doc, component, tokens))
                continue
            if union is None:
                union = np.unique(np.concatenate([t for *_, t in members])) if members else tokens[:0]
            if 100 * _shared(tokens, union) < MIN_PERCENT * len(tokens):
                continue
            linked = {component}
            for other, its_component, t in members:
                if its_component not in linked and similar(tokens, t):
                    links.append((doc, other))
                    linked.add(its_component)
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _compare(filed: DataFrame, queries: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of ``queries`` (grp, doc_id) with the documents that are ``filed`` (doc_id, component, grp) in that group."""
    members = filed.join(queries.select("grp").distinct(), "grp", "left_semi")
    parts = members.groupBy("grp").agg(F.ceil(F.count("*") / GROUP_MEMBERS).alias("parts"))
    members = members.join(parts, "grp").select("grp", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), F.lit(False).alias("query"), "doc_id")
    queries = queries.join(parts, "grp").select(
        "grp", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("query"), "doc_id")
    return (members.union(queries).join(sets, "doc_id").join(filed.select("doc_id", "component"), "doc_id")
            .repartition("grp", "part").sortWithinPartitions("grp", "part", "query")
            .select("grp", "part", "query", "doc_id", "component", "shingles").mapInArrow(_open_groups, "a bigint, b bigint"))


def _file(ids: DataFrame, groups: DataFrame, closest: DataFrame) -> DataFrame:
    """doc_id, component and grp: a document is filed with its component or, if it
    has no link to a smaller id, with the group that is ``closest`` (grp, doc_id) to it."""
    return stored(ids.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(closest, "doc_id", "left")
                  .select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.coalesce("component", "grp", "doc_id").alias("grp")))


def _closest_groups(met: DataFrame, filed: DataFrame) -> DataFrame:
    """For each document the component, other than its own, that most often leads a bucket that it is in."""
    named = met.join(filed.select("doc_id", "component"), "doc_id")
    first = lambda group: F.max(F.struct("count", (-F.col(group)).alias("id"))).alias("top")
    top = (named.groupBy("key", "component").count().groupBy(F.col("key").alias("_key")).agg(first("component"))
           .select("_key", (-F.col("top.id")).alias("_grp")))
    return stored(named.join(top, F.col("key") == F.col("_key")).where("component <> _grp").groupBy("doc_id", "_grp").count()
                  .groupBy("doc_id").agg(first("_grp")).select((-F.col("top.id")).alias("grp"), "doc_id"))


def _other_groups(met: DataFrame, filed: DataFrame) -> DataFrame:
    """Every document with every group in which it has met an earlier component."""
    named = met.join(filed, "doc_id")
    near = named.groupBy(F.col("key").alias("_key"), F.col("grp").alias("_grp")).agg(F.min("component").alias("_low"))
    return stored(named.join(near, (F.col("key") == F.col("_key")) & (F.col("_low") < F.col("component")))
                  .select(F.col("_grp").alias("grp"), "doc_id").distinct())


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for ``docs`` (doc_id, text).

    component_id is the smallest doc_id that is reached by links between documents;
    a text that is null or has no words links with nothing.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>"))
    # Documents with equal sets link; the first stands for all.
    first = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    distinct = sketches.join(first, "digest").where("doc_id = first_id").select("doc_id", F.explode("keys").alias("key"))
    shared = distinct.groupBy(F.col("key").alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    met = stored(distinct.join(shared, F.col("key") == F.col("_key")).select("key", "doc_id"))
    wanted = bit_map(met.select(place(F.col("doc_id"))))
    sets = stored(texts.withColumn("place", place(F.col("doc_id"))).mapInArrow(_sets(wanted), "doc_id bigint, shingles binary"))

    # Most links are found by comparing each document with one group: first with a
    # leader, then with the component around it.  Then it is compared with all groups.
    ids = sets.select("doc_id").join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    filed = stored(ids.select("doc_id", F.col("doc_id").alias("component"), F.col("doc_id").alias("grp")))
    links = None
    for last in (False, False, True):
        queries = _other_groups(met, filed) if last else _closest_groups(met, filed)
        by_component = filed if last else filed.withColumn("grp", F.col("component"))
        found = stored(_compare(by_component, queries, sets))
        links = found if links is None else links.union(found)
        groups = components(links)
        if not last:
            filed = _file(ids, groups, queries)
    return (sketches.join(first, "digest", "left").join(groups, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents, for every document."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of each group of similar ones.

    Of rows with the same id and text one stays.  Different texts that share an id
    are documents of their own.  Documents without an id are compared with none and stay.
    """
    named = with_own_id(docs)
    texts = named.where("doc_id is not null").select(F.col("_own").alias("doc_id"), "text")
    kept = similar_groups(texts).where("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    return (named.dropDuplicates(["_own"]).join(kept, F.col("_own") == F.col("_id"), "left")
            .where("doc_id is null or _id is not null").select(docs.columns))
