"""Turn texts into fill-in-the-middle examples, cut between lines.

A text is split at two line ends into prefix, middle and suffix, which are put
in another order with a marker before each.  To find the cuts, the text is seen
as blocks of fixed size.  A Fenwick tree over the blocks holds how many lines end
and how many code points begin in each; a descent by powers of two finds the
block with the wanted line end, and only that block is searched.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import blocks

BLOCK_SIZE = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Of 100 texts, how many are cut at all, and how many of those have their suffix first.
CUT_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
EXAMPLES = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class LineIndex:
    """Finds where a text's lines end, and how many code points lie before."""

    def __init__(self, text: bytes, size: int = BLOCK_SIZE):
        self.raw = np.frombuffer(text, np.uint8)
        self.size = size
        starts = np.arange(0, len(text), size)
        ends = np.add.reduceat(self.raw == 10, starts, dtype=np.int64)
        points = np.add.reduceat((self.raw & 0xC0) != 0x80, starts, dtype=np.int64)
        # Node i covers the i & -i blocks up to block i.
        node = np.arange(1, len(starts) + 1)
        before = node - (node & -node)
        sums = np.concatenate((np.zeros((1, 2), np.int64), np.cumsum(np.stack((ends, points), 1), 0)))
        self.tree = [(0, 0), *map(tuple, (sums[node] - sums[before]).tolist())]
        self.lines = int(sums[-1, 0]) + (text[-1:] != b"\n")

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and code points of the text's first ``lines`` lines."""
        if not lines:
            return 0, 0
        block, points, left = 0, 0, lines
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] < left:
                block += step
                left -= self.tree[block][0]
                points += self.tree[block][1]
            step >>= 1
        part = self.raw[block * self.size:(block + 1) * self.size]
        # The last line may have no line end; it ends with the text, beyond all blocks.
        stop = int(np.flatnonzero(part == 10)[left - 1]) + 1 if len(part) else 0
        return block * self.size + stop, points + int(np.count_nonzero((part[:stop] & 0xC0) != 0x80))


def example(doc_id: int | None, text: bytes, seed: int, cut_percent: int, suffix_first_percent: int) -> tuple:
    """The row of EXAMPLES for one text."""
    lines = LineIndex(text) if text else None
    n = lines.lines if lines else 0
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or any(m in text for m in marks) or h3 % 100 >= cut_percent:
        return doc_id, n, "plain", None, None, text
    (a, prefix_chars), (b, chars) = (lines.after(k) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < suffix_first_percent:
        form, parts = "spm", (marks[1], suffix, marks[0], prefix, marks[2], middle)
    else:
        form, parts = "psm", (marks[0], prefix, marks[1], suffix, marks[2], middle)
    return doc_id, n, form, prefix_chars, chars - prefix_chars, b"".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One example for each document (doc_id, text), the same in every run.

    ``n`` counts the text's lines.  ``form`` is "psm" (prefix, suffix, middle),
    "spm" (suffix, prefix, middle) or "plain" for texts left as they are: empty or
    null ones (their output is empty), ones that hold a marker, and those beyond
    ``cut_percent``.  Repeated rows give equal examples; rows without an id are cut
    alike by their number of lines.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.binary())])

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, texts in blocks(batch.column("text")):
                made = [example(i, t, seed, cut_percent, suffix_first_percent) for i, t in zip(ids[row:], texts)]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*made), schema)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, EXAMPLES)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Examples from all documents, with checksums of each and of the text that it gives back."""
    examples = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
