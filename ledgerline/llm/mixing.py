"""Mix sources to target weights by a low-discrepancy schedule.

Multiples of the golden ratio, modulo 1, fall evenly into any division of the
unit interval.  Slot n of the schedule takes the source in whose share the n-th
such point lies, so every stretch of the schedule has nearly the wanted mix.  The
k-th slot of a source takes the k-th block of its shuffled words, and starts
again at its end.  All work is done by SQL functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.own_ids import with_own_id
from ledgerline.llm.running import running_total
from ledgerline.llm.scratch import stored

MOST_PASSES = 3
GOLDEN = 0.6180339887498949
#: Blocks have a 100,000th part of all words, within these limits.
BLOCK_WORDS = (16, 4096)
#: Small sources have smaller blocks, so that a slot more or less hardly changes their share.
LEAST_BLOCKS = 200
#: Cells of the unit interval by which points find their source.
CELLS = 4096
RANKED_TOGETHER = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """source_no, source, source_size and target for ``sizes`` (source, size).

    The sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes.  A target stops at MOST_PASSES times the source's size;
    what is over is shared among the others by weight.  One row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    everywhere = Window.partitionBy()
    by_limit = Window.orderBy("_limit", "source_no")
    cap = MOST_PASSES * F.col("source_size")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    left = F.sum("source_size").over(everywhere) - (F.sum(cap).over(by_limit) - cap)
    heavier = F.sum("_weight").over(everywhere) - (F.sum("_weight").over(by_limit) - F.col("_weight"))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumn("_weight", weight).withColumn("_limit", cap / F.col("_weight"))
            .withColumn("_level", left / heavier)
            .withColumn("_level", F.max(F.when(F.col("_limit") >= F.col("_level"), F.col("_level"))).over(everywhere))
            .select("source_no", "source", "source_size", F.least(cap.cast("double"), F.col("_level") * F.col("_weight")).alias("target")))


def block_words(block: int) -> Column:
    """The words in a block of the source with ``source_size`` words: ``block``, or fewer if it is small."""
    return F.least(F.lit(block), F.greatest(F.floor(F.col("source_size") / LEAST_BLOCKS), F.lit(1)))


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """The slots in order: slot, source_no, block_no and pass of the source.

    ``targets`` is a stored table from ``source_targets``.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words(block))
    wanted = (targets.where("source_size > 0").withColumn("blocks", blocks)
              .withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size")))
    total = wanted.agg(F.sum("slots")).first()[0] or 0.0
    upto = F.sum("slots").over(Window.orderBy("source_no")) / F.lit(max(total, 1e-9))
    shares = (wanted.withColumn("high", upto).withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("source_no")))
              .withColumn("high", F.when(F.lead("high").over(Window.orderBy("source_no")).isNull(), 2.0).otherwise(F.col("high")))
              .select("source_no", "blocks", "low", "high", F.explode(F.sequence(
                  F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS)))).alias("cell")))
    point = (F.col("id") + 0.5) * GOLDEN
    slots = spark.range(round(total)).withColumn("point", point - F.floor(point)).withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = (slots.join(shares, "cell").where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
             .select(F.col("id").alias("slot"), "source_no", "blocks", F.lit(1).alias("_one"), F.floor(F.col("id") / RANKED_TOGETHER).alias("_bucket")))
    return (running_total(drawn, ["source_no"], "_bucket", ["slot"], "_one", "_rank")
            .withColumn("pass", F.floor(F.col("_rank") / F.col("blocks"))).where(F.col("pass") < MOST_PASSES)
            .select("slot", "source_no", (F.col("_rank") % F.col("blocks")).alias("block_no"), "pass"))


def shuffled_blocks(sizes: DataFrame, targets: DataFrame, block: int, buckets: int, seed: int = 7) -> DataFrame:
    """Each source's documents in shuffled order, cut into blocks of ``block_words``:
    source_no, block_no, doc_id, start and length in words."""
    placed = (sizes.where("size > 0").join(targets.select("source_no", "source", block_words(block).alias("_block")), sizes["source"].eqNullSafe(targets["source"]))
              .select("doc_id", "size", "source_no", "_block", F.xxhash64(F.lit(seed), "doc_id").alias("_order"))
              .withColumn("_bucket", F.pmod("_order", F.lit(buckets))))
    placed = running_total(placed, ["source_no"], "_bucket", ["_order", "doc_id"], "size", "_at")
    last = F.col("_at") + F.col("size")
    begin, end = F.col("block_no") * F.col("_block"), (F.col("block_no") + 1) * F.col("_block")
    return (placed.withColumn("block_no", F.explode(F.sequence(F.floor(F.col("_at") / F.col("_block")), F.floor((last - 1) / F.col("_block")))))
            .select("source_no", "block_no", "doc_id", (F.greatest("_at", begin) - F.col("_at")).alias("start"),
                    (F.least(last, end) - F.greatest("_at", begin)).alias("length")))


def mix(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(targets, mixed) for ``sizes``, a stored table with doc_id, source and size in words.

    ``mixed`` has the pieces of documents in training order: slot, pass, doc_id,
    start and length in words.  Documents without words are in no piece; an empty
    table gives no rows.  The same table gives the same mix.
    """
    targets = stored(source_targets(sizes))
    words, rows = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    block = min(max(words // 100_000, BLOCK_WORDS[0]), BLOCK_WORDS[1])
    pieces = shuffled_blocks(sizes, targets, block, 1 + rows // RANKED_TOGETHER)
    return targets, schedule(targets, block).join(pieces, ["source_no", "block_no"]).select("slot", "pass", "doc_id", "start", "length")


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words; a null text has none."""
    words = F.size(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"))
    edges = F.coalesce("text", F.lit(""))
    # White space at either end leaves an empty part there.
    size = words - edges.rlike(r"^[\x20\x09-\x0D]").cast("int") - edges.rlike(r"[\x20\x09-\x0D]\z").cast("int")
    return docs.select("doc_id", "source", F.greatest(F.when(edges == "", 0).otherwise(size), F.lit(0)).cast("bigint").alias("size"))


def taken_words(sizes: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words in the mix, repeats counted) for each row of ``sizes``."""
    targets, mixed = mix(sizes)
    taken = mixed.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return taken_words(stored(word_counts(spark.read.parquet(f"{folder}/documents.parquet"))))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, from none to three times.

    Documents without an id and different texts that share one are mixed like all others.
    """
    named = with_own_id(docs)
    sizes = stored(word_counts(named.withColumn("doc_id", F.col("_own"))))
    # Each of several equal rows has the words taken of all of them.
    shares = (taken_words(sizes).groupBy(F.col("doc_id").alias("_id"))
              .agg(F.round(F.max("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("_copies"))
              .where("_copies > 0"))
    return (named.join(shares, F.col("_own") == F.col("_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))
