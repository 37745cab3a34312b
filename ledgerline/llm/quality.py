"""Quality rules on repetition, from a suffix array of each text.

The suffix array orders a text's suffixes by words.  Neighbours in it that
begin alike form longest-common-prefix intervals, and the deepest interval that
holds a suffix gives the longest passage which starts there and occurs
elsewhere in the text too.  The spans of these maximal repeats are united; a
text is rejected when they cover too much of it or when one of them is too long.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.words import Words, blocks, encoded

#: Repeats of at least so many words count towards the covered share.
MIN_REPEAT_WORDS = 8
#: Rejected when repeats cover more than this share of the characters in words ...
MAX_COVERED = 0.4
#: ... or when one repeat has more than this share of the words.
MAX_LONGEST = 0.3

MIN_WORDS = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, covered_fraction double, longest_repeat bigint, base_failed boolean, kept boolean")


def longest_repeats(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the length in words of the longest passage that starts
    there and occurs at least twice in the same text.

    ``codes`` numbers the words; text t has the words first[t]:first[t + 1].
    Prefix doubling sorts all texts' suffixes together: a round orders the
    suffixes that still tie by twice as many words.  The ranks of every round are
    kept, and neighbours' common prefixes are read from them.
    """
    counts = np.diff(first)
    texts = len(counts)
    text = np.repeat(np.arange(texts), counts + 1)  # each text gets an end mark of its own
    n = len(codes) + texts
    ends = np.cumsum(counts + 1) - 1
    word_at = np.ones(n, bool)
    word_at[ends] = False
    value = np.full(n, int(codes.max(initial=0)) + 1, np.int64)
    value[word_at] = codes
    key = text * (int(value.max(initial=0)) + 1) + value

    order = np.argsort(key)
    rank = np.empty(n, np.int64)
    active, rank = _regroup(np.arange(n), order, key[order], rank)
    rounds, step = [rank.astype(np.int32)], 1
    while len(active):
        at = order[active]
        key = rank[at] * n + rank[at + step]
        by = np.argsort(key)
        order[active] = at[by]
        active, rank = _regroup(active, order[active], key[by], rank)
        rounds.append(rank.astype(np.int32))
        step *= 2

    left = np.flatnonzero(rounds[0][order[1:]] == rounds[0][order[:-1]])
    a, b = order[left].copy(), order[left + 1].copy()
    common = np.zeros(len(left), np.int64)
    for k in range(len(rounds) - 1, -1, -1):
        same = rounds[k][a] == rounds[k][b]
        common += same * (1 << k)
        a += same * (1 << k)
        b += same * (1 << k)
    deepest = np.zeros(n, np.int64)
    np.maximum.at(deepest, order[left], common)
    np.maximum.at(deepest, order[left + 1], common)
    return deepest[word_at]


def _regroup(slots: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, rank: np.ndarray):
    """Rank the suffixes that fill ``slots`` in the order of ``keys``; the slots that still tie."""
    starts = np.ones(len(keys), bool)
    starts[1:] = keys[1:] != keys[:-1]
    group = np.cumsum(starts) - 1
    rank[suffixes] = slots[starts][group]
    tied = np.bincount(group)[group] > 1 if len(keys) else starts
    return slots[tied], rank


def covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    begin = np.flatnonzero(repeats >= least)
    change = np.bincount(begin, minlength=len(repeats) + 1)
    change -= np.bincount(begin + repeats[begin], minlength=len(repeats) + 1)
    return np.cumsum(change)[:-1] > 0


def _per_text(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``borders``."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(total[borders])


def _duplicate_lines(words: Words) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    stops = np.flatnonzero(words.raw == 10)
    starts = np.concatenate(([0], stops[:-1] + 1))
    codes, _ = encoded(words.raw[words.raw != 10], stops - starts)
    text = np.searchsorted(words.text_begin, starts, side="right") - 1
    has_word = np.searchsorted(words.begin, starts) < np.searchsorted(words.begin, stops)
    text, codes = text[has_word], codes[has_word].astype(np.int64)
    texts = len(words.first) - 1
    distinct = np.unique(text * (int(codes.max(initial=0)) + 1) + codes, return_index=True)[1]
    return np.bincount(text, minlength=texts) - np.bincount(text[distinct], minlength=texts)


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measures of each text by name."""
    words = Words(texts)
    n_words = words.counts()
    letters = _per_text((words.raw & 0xC0) != 0x80, np.stack([words.begin, words.end], 1).ravel())[::2] \
        if len(words) else np.zeros(0, np.int64)
    repeats = longest_repeats(words.codes()[0], words.first)
    word_chars = _per_text(letters, words.first)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.text_of_word(), repeats)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _per_text(SYMBOLS[words.raw], words.text_begin),
        "n_dup_lines": _duplicate_lines(words),
        "n_repeat_words": _per_text(covered(repeats, 3), words.first),
        "covered_fraction": _per_text(letters * covered(repeats, MIN_REPEAT_WORDS), words.first) / np.maximum(word_chars, 1),
        "longest_repeat": longest,
    }


def judge(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """base_failed (too short, or mostly repeated phrases) and kept, from the measures."""
    n = found["n_words"]
    failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > 50 * n)
    kept = ~failed & (found["covered_fraction"] <= MAX_COVERED) \
        & (found["longest_repeat"] <= np.maximum(MAX_LONGEST * n, MIN_REPEAT_WORDS))
    return {"base_failed": failed, "kept": kept}


def score_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, text).

    A null or empty text has no words and is rejected.  Repeated rows are judged
    alike; other columns of ``docs`` are ignored.
    """
    def run(batches):
        for batch in batches:
            for start, texts in blocks(batch.column("text")):
                found = measure(texts)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(start, len(texts)), **found, **judge(found)})

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules.

    The rules run beside the rows that they judge, so nothing is shuffled.
    """
    def run(batches):
        for batch in batches:
            for start, texts in blocks(batch.column("text")):
                yield batch.slice(start, len(texts)).filter(pa.array(judge(measure(texts))["kept"]))

    return docs.mapInArrow(run, docs.schema)
