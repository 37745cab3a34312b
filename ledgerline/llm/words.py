"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are handled in blocks of a few megabytes, so
memory is bounded by the block or the longest single text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 3 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
MIX = 0x9E3779B97F4A7C15


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(row number of the first text, texts) for runs of rows of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        part = column.slice(start, stop - start).cast(pa.large_binary())
        yield start, pc.fill_null(part, b"").to_pylist()
        start = stop


class Words:
    """The words of a block of texts.

    ``begin`` and ``end`` are byte positions in ``raw`` (the texts joined by
    line feeds); text ``t`` has the words ``first[t]`` to ``first[t + 1]`` and
    starts at byte ``text_begin[t]``.
    """

    def __init__(self, texts: list[bytes]):
        self.raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_begin = np.concatenate(([0], np.cumsum(lengths + 1)))
        self.space = IS_SPACE[self.raw]
        edges = np.flatnonzero(self.space[1:] != self.space[:-1]) + 1
        if not self.space[0]:
            edges = np.concatenate(([0], edges))
        self.begin, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.begin, self.text_begin)

    def __len__(self) -> int:
        return len(self.begin)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal for equal words, and the distinct words by number."""
        return encoded(self.raw[~self.space], self.end - self.begin)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every block and task."""
        codes, distinct = self.codes()
        table = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
        return table[codes]


def encoded(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary codes and dictionary of byte strings that lie end to end in ``data``."""
    offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    data = np.ascontiguousarray(data)
    values = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    return values.indices.to_numpy(), values.dictionary


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive entries (texts' borders are the caller's business)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(MIX)
        out += hashes[i:i + n]
    return out ^ (out >> np.uint64(29))


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For each window of ``size`` words of the block: does it lie in one text?"""
    text = words.text_of_word()
    n = max(0, len(text) - size + 1)
    return text[:n] == text[len(text) - n:]
