"""Remove passages that occur earlier in the corpus, with suffix automata.

Every window of WINDOW_WORDS words is filed under its anchor, the phrase in it
with the smallest hash.  Equal windows have equal anchors, so the corpus falls into
small reference shards, one per anchor that occurs more than once.  Each shard's
texts are streamed in order through the suffix automaton of those before them: where
the longest match reaches the window's length, the window is a repeat.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.membership import BITS, bit_map, has, place
from ledgerline.llm.scratch import stored
from ledgerline.llm.words import Words, blocks, whole_windows, window_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 10
#: An anchor with more passages than this has a shard for each of its windows.
LARGEST_SHARD = 100_000
PASSAGE = "shard bigint, doc_id bigint, start bigint, windows int, words binary"
REPEATED = "doc_id bigint, start bigint, mask int"


class Passages:
    """The windows of a block of texts, joined to passages that have their anchor in one place."""

    def __init__(self, texts: list[bytes], split: np.ndarray | None = None):
        self.words = Words(texts)
        self.hashes = self.words.hashes()
        whole = whole_windows(self.words, WINDOW_WORDS)
        phrases = window_hashes(self.hashes, ANCHOR_WORDS)
        at = np.arange(len(phrases))
        reach, wanted = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
        while reach < wanted:  # the first smallest phrase among twice as many
            step = min(reach, wanted - reach)
            left, right = at[:len(at) - step], at[step:]
            at = np.where(phrases[right] < phrases[left], right, left)
            reach += step
        at = at[:len(whole)]
        shard = phrases[at]
        begins = np.ones(len(whole), bool)
        begins[1:] = (at[1:] != at[:-1]) | ~whole[:-1]
        alone = np.zeros(len(whole), bool)
        if split is not None:
            self.windows = window_hashes(self.hashes, WINDOW_WORDS)
            alone = has(split, shard & np.uint64(BITS - 1))
            shard = np.where(alone, self.windows, shard)
            begins |= alone
        begins &= whole
        self.start = np.flatnonzero(begins)
        stops = np.flatnonzero(begins | ~whole)
        self.count = np.append(stops, len(whole))[np.searchsorted(stops, self.start, side="right")] - self.start
        self.shard, self.alone = shard[self.start], alone[self.start]


def _count_anchors(batches):
    for batch in batches:
        for _, texts in blocks(batch.column("text")):
            shards, n = np.unique(Passages(texts).shard, return_counts=True)
            yield pa.RecordBatch.from_pydict({"shard": shards.view(np.int64), "n": n})


def _passages(repeated, split):
    """The passages with a repeated anchor.  Of equal ones in a block, only the first
    has its words sent; the others are known to be repeats."""
    def run(batches):
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for row, texts in blocks(batch.column("text")):
                found = Passages(texts, split.value)
                kept = np.flatnonzero(found.alone | has(repeated.value, found.shard & np.uint64(BITS - 1)))
                start, count = found.start[kept], found.count[kept]
                text = np.searchsorted(found.words.first, start, side="right") - 1
                doc = doc_ids[row + text]
                content = found.windows[start] * np.uint64(31) + found.windows[start + count - 1] + count.astype(np.uint64)
                order = np.lexsort((start, doc, content))
                first = np.ones(len(order), bool)
                first[1:] = content[order][1:] != content[order][:-1]
                new = np.zeros(len(order), bool)
                new[order] = first
                codes = found.hashes.astype(np.uint32)
                sent = [codes[a:a + n + WINDOW_WORDS - 1].tobytes() if x else None for a, n, x in zip(start.tolist(), count.tolist(), new.tolist())]
                # Known repeats need no shard and are spread evenly.
                shard = np.where(new, found.shard[kept].view(np.int64), np.arange(len(kept)) * 7919 + row)
                yield pa.RecordBatch.from_pydict({
                    "shard": shard, "doc_id": doc, "start": start - found.words.first[text],
                    "windows": pa.array(count, pa.int32()), "words": pa.array(sent, pa.binary())})
    return run


class SuffixAutomaton:
    """All phrases of the texts that were added, as paths from state 0."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the longest phrase of ``state`` followed by ``word``, made from ``target`` if that has longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            state, new = last, self._state(self.length[last] + 1, 0, {})
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[int]) -> list[int]:
        """For each word, the length of the longest known phrase that ends with it."""
        state = length = 0
        out = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            out.append(length)
        return out


def _stream(batches):
    """Each passage's windows that an earlier passage of its shard has, as a bit mask."""
    shard, waiting, automaton = None, None, None
    for batch in batches:
        found = []
        for key, doc, start, windows, data in zip(*(c.to_pylist() for c in batch.columns)):
            if data is None:
                found.append((doc, start, (1 << windows) - 1))
                continue
            words = np.frombuffer(data, np.uint32).tolist()
            if key != shard:
                shard, waiting, automaton = key, words, None
                continue
            if automaton is None:  # most shards of one passage need none
                automaton = SuffixAutomaton()
                automaton.add(waiting)
            mask = sum(1 << i for i, n in enumerate(automaton.matches(words)[WINDOW_WORDS - 1:]) if n >= WINDOW_WORDS)
            if mask:
                found.append((doc, start, mask))
            if mask != (1 << windows) - 1:
                automaton.add(words)
        doc, start, mask = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()), "mask": pa.array(mask, pa.int32())})


def repeated_windows(docs: DataFrame, largest_shard: int = LARGEST_SHARD) -> DataFrame:
    """Windows of ``docs`` (doc_id, text) that occur earlier: by smaller doc_id, or earlier in the same text.

    Bit i of ``mask`` stands for the window that starts at word ``start`` + i.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    counts = stored(texts.mapInArrow(_count_anchors, "shard bigint, n bigint").groupBy("shard").agg(F.sum("n").alias("n")).where("n > 1"))
    at = F.pmod("shard", F.lit(BITS))
    repeated, split = bit_map(counts.select(at)), bit_map(counts.where(F.col("n") > largest_shard).select(at))
    passages = texts.mapInArrow(_passages(repeated, split), PASSAGE)
    return stored(passages.repartition("shard").sortWithinPartitions("shard", "doc_id", "start").mapInArrow(_stream, REPEATED))


def _without_repeats(texts: list[bytes], removed: list | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Numbers of words and of removed words, and what is left of each text, joined by spaces."""
    words = Words(texts)
    gone = np.zeros(len(words) + 1, np.int64)
    for first, spans in zip(words.first.tolist(), removed or []):
        for span in spans or ():
            for i in range(span["mask"].bit_length()):
                if span["mask"] >> i & 1:
                    gone[first + span["start"] + i] += 1
                    gone[first + span["start"] + i + WINDOW_WORDS] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    left = []
    for text, a, b in zip(texts, words.first[:-1].tolist(), words.first[1:].tolist()):
        parts = text.split()
        left.append(b" ".join(parts if not gone[a:b].any() else [w for w, g in zip(parts, gone[a:b].tolist()) if not g]))
    total = np.concatenate(([0], np.cumsum(gone)))
    return words.counts(), np.diff(total[words.first]), left


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the text that is left of each of ``docs`` (doc_id, text).

    A word goes if a window that covers it occurs earlier.  The words left are joined
    by single spaces.  A null text has no words.  Rows without
    a doc_id are left whole; rows that share one lose what any of them repeats.
    """
    windows = repeated_windows(docs)
    touched = bit_map(windows.select(place(F.col("doc_id"))))
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"

    def finish(batches):
        for batch in batches:
            removed = batch.column("removed").to_pylist() if "removed" in batch.schema.names else None
            for row, texts in blocks(batch.column("text")):
                n, gone, left = _without_repeats(texts, removed and removed[row:row + len(texts)])
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(row, len(texts)), "n_words": n, "n_removed": gone,
                                                  "text": pa.array(left, pa.binary()).cast(pa.string())})

    def only(wanted):
        def run(batches):
            for batch in batches:
                yield batch.filter(pa.array(has(touched.value, batch.column("place").to_numpy()) == wanted)).drop_columns(["place"])
        return texts.mapInArrow(run, "doc_id bigint, text string")

    texts = docs.select("doc_id", "text", place(F.col("doc_id")).alias("place"))
    removed = windows.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "mask")).alias("removed"))
    with_repeats = only(True).join(removed, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "removed")
    return only(False).mapInArrow(finish, schema).union(with_repeats.mapInArrow(finish, schema))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without earlier passages, and its hash."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
