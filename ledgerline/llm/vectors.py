"""Find near-duplicate vectors through spherical caps.

Filter directions are sums of one code word per block of (randomly turned)
coordinates.  So a vector's closest directions, among a million per code, are found
by merging the best few words of each block.  Vectors meet where they lie in the
cap of the same direction; each such pair is verified once, in the first cap that it
shares.  A cap with many vectors is compared in matrix blocks, which return each
vector's number of links and the group that it reaches, not the pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.scratch import stored

MIN_COSINE = 0.98
BLOCKS = 4
CODE_WORDS = 32
#: Independent codes, and the caps of each that take a vector: the caps are as high
#: as that allows.  Vectors with a cosine of 0.98 share ten or more of the 24.
CODES = 3
CAPS = 8
#: Caps with more vectors are compared in blocks of about BLOCK vectors.
FEW = 32
BLOCK = 1024


def _best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    at = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return at, np.take_along_axis(scores, at, 1)


def _merge(left: tuple, right: tuple, right_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The best pairs of a direction from ``left`` and one from ``right``, which has ``right_size`` in all."""
    total = (left[1][:, :, None] + right[1][:, None, :]).reshape(len(left[1]), -1)
    at, scores = _best(total, CAPS)
    width = right[1].shape[1]
    return np.take_along_axis(left[0], at // width, 1) * right_size + np.take_along_axis(right[0], at % width, 1), scores


def caps_of(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """The numbers of the filter directions closest to each vector, ascending."""
    size = -(-vectors.shape[1] // BLOCKS) * BLOCKS
    vectors = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    found = []
    for code in range(CODES):
        random = np.random.default_rng([seed, code])
        turned = vectors @ np.linalg.qr(random.normal(size=(size, size)))[0]
        words = random.normal(size=(BLOCKS, CODE_WORDS, size // BLOCKS))
        words /= np.linalg.norm(words, axis=2, keepdims=True)
        a, b, c, d = (_best(turned[:, i * size // BLOCKS:(i + 1) * size // BLOCKS] @ words[i].T, CAPS) for i in range(BLOCKS))
        whole = _merge(_merge(a, b, CODE_WORDS), _merge(c, d, CODE_WORDS), CODE_WORDS ** 2)
        found.append(whole[0] + code * CODE_WORDS ** BLOCKS)
    return np.sort(np.concatenate(found, axis=1), axis=1)


def _with_caps(batches):
    for batch in batches:
        lists = batch.column("embedding")
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes):  # vectors of different lengths never meet
            rows = batch.filter(pa.array(sizes == size))
            vectors = rows.column("embedding").flatten().to_numpy().astype(float).reshape(-1, size)
            caps = caps_of(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            yield pa.RecordBatch.from_pydict({
                "id": rows.column("id"), "space": rows.column("space"), "caps": pa.array(list(caps), pa.list_(pa.int32()))})


def _close(least: float):
    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            x, y = (batch.column(c).flatten().to_numpy().astype(float) for c in ("x", "y"))
            first = batch.column("x").offsets.to_numpy()[:-1] - batch.column("x").offsets[0].as_py()
            cosine = np.add.reduceat(x * y, first) / np.sqrt(np.add.reduceat(x * x, first) * np.add.reduceat(y * y, first))
            yield batch.select(["a", "b"]).filter(pa.array(cosine >= least))
    return run


def _groups(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links reaches."""
    first = np.arange(len(linked))
    waiting = linked.any(axis=1)
    while waiting.any():
        start = int(waiting.argmax())
        reached = np.arange(len(linked)) == start
        while reached.any():
            first[reached] = start
            waiting &= ~reached
            reached = linked[reached].any(axis=0) & waiting
    return first


def _met_before(cap: int, caps: np.ndarray) -> np.ndarray:
    """Which pairs of vectors share a cap with a smaller number than ``cap``?"""
    met = np.zeros((len(caps), len(caps)), bool)
    row, column = np.nonzero(caps < cap)
    number = caps[row, column]
    order = np.argsort(number, kind="stable")
    for rows in np.split(row[order], np.flatnonzero(np.diff(number[order])) + 1):
        if len(rows) > 1:
            met[np.ix_(rows, rows)] = True
    return met


def _compare_blocks(least: float):
    """Links between two blocks of one cap, or within one: per vector their number, copies included, and its group."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, cap, left, right = (k.as_py() for k in key)
        table = table.combine_chunks().sort_by("id")
        rows = len(table)
        numbers = lambda name: table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
        vectors = numbers("embedding").astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = (vectors @ vectors.T >= least) & ~_met_before(cap, numbers("caps"))
        linked |= linked.T
        np.fill_diagonal(linked, False)
        if left != right:
            block = table["block"].to_numpy()
            linked &= block[:, None] != block
        ids, some = table["id"].to_numpy(), linked.any(axis=1)
        return pa.table({"id": ids[some], "others": (linked @ table["copies"].to_numpy())[some], "root": ids[_groups(linked)][some]})
    return run


def link_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for ``vectors`` (vec_id, embedding, label).

    Two vectors of the same label link at a cosine of ``least`` or more.  Vectors
    that are null, empty or zero, hold null or non-finite numbers or have no label
    link with nothing.  Equal vectors are compared once for all.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding")
    first = stored(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    space = F.xxhash64("label", F.size("embedding"))
    caps = stored(first.select("id", space.alias("space"), "embedding").mapInArrow(_with_caps, "id bigint, space bigint, caps array<int>"))

    copies = first.select("id", "copies")
    plain = first.select("id", "embedding")
    side = caps.withColumn("cap", F.explode("caps"))
    full = stored(side.groupBy("space", "cap").agg(F.count("*").alias("n")).where(F.col("n") > FEW)
                  .select("space", "cap", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    few = side.join(full, ["space", "cap"], "left_anti")
    met = few.select("space", "cap", F.col("id").alias("a"), F.col("caps").alias("_a")).join(
        few.select("space", "cap", F.col("id").alias("b"), F.col("caps").alias("_b")), ["space", "cap"])
    once = met.where((F.col("a") < F.col("b")) & (F.col("cap") == F.array_min(F.array_intersect("_a", "_b")))).select("a", "b")
    links = stored(once.join(plain.toDF("a", "x"), "a").join(plain.toDF("b", "y"), "b").mapInArrow(_close(least), "a bigint, b bigint"))

    # Every block of a cap meets every other and itself once.
    blocks = side.join(full, ["space", "cap"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "space", "cap", F.least("block", "_other").alias("left"), F.greatest("block", "_other").alias("right"), "id", "block", "caps")
    dense = stored(pairs.join(plain, "id").join(copies, "id").groupBy("space", "cap", "left", "right")
                   .applyInArrow(_compare_blocks(least), "id bigint, others bigint, root bigint"))

    ends = links.union(links.select("b", "a")).toDF("id", "other")
    counts = ends.join(copies.toDF("other", "others"), "other").select("id", "others").union(dense.select("id", "others"))
    others = counts.groupBy("id").agg(F.sum("others").alias("others"))
    links = links.union(dense.where("id <> root").select("id", "root"))
    found = (first.join(others, "id", "left").join(components(links).withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                     (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
             .where((F.col("n_links") > 0)))
    return (rows.join(found, usable & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
