"""Write token-id matrices: documents packed best-fit, longest first.

Each task packs what it reads, some million ids at a time, so nothing is
shuffled and memory is bounded.  A document longer than a line of the matrix is
split into whole lines and a rest; no id is lost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.tokens import TextEncoder, tokenizer_path
from ledgerline.llm.words import blocks

LINE_TOKENS = 4096
#: Ids that are packed together; more leave less padding and take more memory.
PACKED_TOGETHER = 3_000_000
PADDING_ID = 0
SCHEMA = ("ids binary, n_tokens int, doc_ids array<bigint>, doc_starts array<bigint>, "
          "cu_seqlens array<int>, position_resets array<int>")


class FreeSpace:
    """Lines by free space, with a segment tree over the spaces 0 .. size.

    A node counts the lines whose free space lies in its range, so the smallest
    space that is large enough is found in a walk up and down the tree.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.lines: dict[int, list[int]] = {}

    def _add(self, space: int, change: int) -> None:
        node = self.leaves + space
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, line: int, space: int) -> None:
        self.lines.setdefault(space, []).append(line)
        self._add(space, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (line, free space) of the tightest line with room for ``needed``."""
        node = self.leaves + needed
        while not self.count[node]:
            while node & 1:  # a right child: all that is above it lies to the right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        space = node - self.leaves
        self._add(space, -1)
        return self.lines[space].pop(), space


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and offset of each piece; no piece is longer than ``size``."""
    line, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, lines = FreeSpace(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take(length)
        if found is None:
            found = lines, size
            lines += 1
        line[i], offset[i] = found[0], size - found[1]
        free.put(found[0], found[1] - length)
    return line, offset


def _matrix(doc_ids: list, ids: np.ndarray, first: np.ndarray, size: int) -> pa.RecordBatch:
    """The packed lines of some documents; document d has the ids first[d]:first[d + 1]."""
    tokens = np.diff(first)
    pieces = -(-tokens // size)
    doc = np.repeat(np.arange(len(tokens)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
    length = np.minimum(tokens[doc] - start, size)
    line, offset = best_fit_decreasing(length, size)
    matrix = np.full((int(line.max()) + 1, size), PADDING_ID, "<u2")
    for i, (row, at, n, source) in enumerate(zip(line.tolist(), offset.tolist(), length.tolist(), (first[doc] + start).tolist())):
        matrix[row, at:at + n] = ids[source:source + n]
    order = np.lexsort((offset, line))
    cuts = np.flatnonzero(np.diff(line[order])) + 1
    rows = np.split(order, cuts)
    return pa.RecordBatch.from_pydict({
        "ids": pa.array([row.tobytes() for row in matrix], pa.binary()),
        "n_tokens": pa.array([int(length[r].sum()) for r in rows], pa.int32()),
        "doc_ids": pa.array([[doc_ids[d] for d in doc[r]] for r in rows], pa.list_(pa.int64())),
        "doc_starts": pa.array([start[r] for r in rows], pa.list_(pa.int64())),
        "cu_seqlens": pa.array([np.append(0, np.cumsum(length[r])) for r in rows], pa.list_(pa.int32())),
        "position_resets": pa.array([offset[r] for r in rows], pa.list_(pa.int32())),
    })


def write_matrices(docs: DataFrame, tokenizer: str | None = None, size: int = LINE_TOKENS) -> DataFrame:
    """Lines of the packed id matrix, one per row.

    ``ids`` holds ``size`` little-endian 16-bit ids, padded after ``n_tokens``.
    ``cu_seqlens`` are the borders of the documents' pieces in the line,
    ``position_resets`` where position ids start again at 0, and ``doc_ids`` and
    ``doc_starts`` say which piece of which document lies there.  A null text
    counts as empty and has the end id alone; repeated rows are packed repeatedly.
    """
    path = tokenizer or tokenizer_path()

    def run(batches):
        encode = TextEncoder(path)
        if encode.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids need more than 16 bits")
        doc_ids, held, tokens = [], [], 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for row, texts in blocks(batch.column("text")):
                ids, first = encode(texts)
                doc_ids += names[row:row + len(texts)]
                held.append((ids.astype(np.uint16), np.diff(first)))
                tokens += len(ids)
                if tokens >= PACKED_TOGETHER:
                    yield _join(doc_ids, held, size)
                    doc_ids, held, tokens = [], [], 0
        if doc_ids:
            yield _join(doc_ids, held, size)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _join(doc_ids: list, held: list, size: int) -> pa.RecordBatch:
    first = np.concatenate(([0], np.cumsum(np.concatenate([n for _, n in held]))))
    return _matrix(doc_ids, np.concatenate([ids for ids, _ in held]), first, size)


def document_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed id matrices."""
    return write_matrices(spark.read.parquet(f"{folder}/documents.parquet"))
