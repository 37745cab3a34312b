"""Pack tokenized documents into fixed-length sequences by their length histogram.

Only the histogram, at most one count per length, reaches the driver.  There the
lengths are placed from the longest down, each into the sequences that are
emptiest so far.  Sequences that are filled alike are handled as one run with a
count, so the work depends on the number of lengths and not on the documents.
Documents then find their places by their rank among those of equal length.
"""

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.running import running_total
from ledgerline.llm.scratch import stored
from ledgerline.llm.tokens import TextEncoder, tokenizer_path
from ledgerline.llm.words import blocks

SEQUENCE_TOKENS = 4096
#: Pieces of one length that a task ranks together.
RANKED_TOGETHER = 20_000
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
SLOT = "length bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint"


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents (doc_id, text) cut into pieces of at most ``size`` ids, with each piece's checksum."""
    def run(batches):
        encode = TextEncoder(tokenizer)
        for batch in batches:
            for row, texts in blocks(batch.column("text")):
                ids, first = encode(texts)
                tokens = np.diff(first)
                pieces = -(-tokens // size)
                text = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(tokens[text] - start, size)
                begin = first[text] + start
                data = memoryview(ids.astype("<u4")).cast("B")
                checks = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(begin.tolist(), length.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(row, len(texts)).take(pa.array(text)), "start": start,
                    "length": length, "ids_crc32": pa.array(checks, pa.int64()), "doc_tokens": tokens[text]})

    return docs.select("doc_id", "text").mapInArrow(run, PIECE)


def shortest_pack_first(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length: rows of SLOT.

    A row says that the pieces of ``length`` with ranks first_rank .. first_rank +
    n - 1 go to the n sequences from first_sequence on, at ``offset``.
    """
    runs: list[tuple[int, int, int]] = []  # used tokens, first sequence, number of sequences
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left, filled = 0, histogram[length], []
        while left:
            if runs and runs[0][0] + length <= size:
                used, first, count = heapq.heappop(runs)
            else:
                used, first, count = 0, sequences, left
                sequences += left
            n = min(count, left)
            if n < count:
                heapq.heappush(runs, (used, first + n, count - n))
            slots.append((length, rank, n, first, used))
            # More pieces of this length may follow into the same sequences, once all others are as full.
            if used + length < size:
                heapq.heappush(runs, (used + length, first, n))
            rank, left = rank + n, left - n
    return slots


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, a stored table with doc_id, start and length.

    Repeated rows are packed as often as they occur.  No pieces give no rows.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(shortest_pack_first(histogram, size), SLOT)
    buckets = 1 + max(histogram.values(), default=0) // RANKED_TOGETHER
    order = ["doc_id", "start"]
    ranked = running_total(
        pieces.withColumns({"_bucket": F.pmod(F.xxhash64(*order), F.lit(buckets)), "_one": F.lit(1)}),
        ["length"], "_bucket", order, "_one", "_rank")
    # The slots depend on the number of lengths only, whatever the number of pieces.
    place = F.broadcast(slots.withColumnRenamed("length", "_length"))
    return (ranked.join(place, (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank"))
                        & (F.col("_rank") < F.col("first_rank") + F.col("n")))
            .withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("first_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their places in the packed sequences.

    A null text counts as empty and has the end id alone.
    """
    return pack(stored(tokenized_pieces(docs, tokenizer or tokenizer_path())))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
