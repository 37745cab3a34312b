"""Byte-pair encoding of many texts at once, and its decoding.

The distinct words of a block of texts are laid end to end.  An index maps each
pair of neighbouring tokens that the vocabulary joins to all places where it
stands.  The joins that occur are applied in the order of their ranks, each at all
its places; the pairs that arise around them are added to the index.  Words are
then copied to wherever they stand in the texts.
"""

import heapq
import json
import os
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.llm.tokens import byte_letters
from ledgerline.llm.words import IS_SPACE, blocks, encoded

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Words that a task remembers between blocks, and the longest of them in bytes.
REMEMBERED_WORDS = 250_000
REMEMBERED_BYTES = 64
#: Bytes of text whose new words are encoded together.
ENCODED_TOGETHER = 6 << 20
ID_BYTES = 4
#: In place of a token: the border between words, and a token that was joined to the one before it.
BORDER, TAKEN = -1, -2
#: Letters below this one are letters in every version of Unicode.
OLD_LETTERS = "\u0250"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Vocabulary:
    """Tokens, joins and special tokens of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            settings = json.load(source)
        model, splitter = settings["model"], settings["pre_tokenizer"]
        if (model["type"], splitter["type"], splitter["add_prefix_space"], settings["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError(f"{path} is no plain byte-level vocabulary")
        ids = model["vocab"]
        letters = {b: chr(b) for b in range(256)} | {b: chr(c) for b, c in byte_letters().items()}
        self.byte_of = {letter: b for b, letter in letters.items()}
        self.id_of_byte = np.array([ids[letters[b]] for b in range(256)])
        self.joins = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        self.special = {t["content"].encode(): t["id"] for t in settings["added_tokens"]}
        # One more than there are ids, so that a pair with the border between words is no other pair.
        self.size = 2 + max(*ids.values(), *self.special.values())
        self.bytes_of_id = [b""] * self.size
        for token, i in ids.items():
            self.bytes_of_id[i] = bytes(self.byte_of[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of_id[i] = token
        made = {joined: rank for rank, (_, _, joined) in enumerate(self.joins)}
        if len(made) < len(self.joins) or any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(self.joins)):
            raise ValueError(f"{path} joins tokens before they are made")
        pairs = np.array([a * self.size + b for a, b, _ in self.joins])
        self.pair_ranks = np.argsort(pairs)
        self.pair_keys = np.append(pairs[self.pair_ranks], -1)  # the last one is what no pair equals


class PairIndex:
    """Where the joins that are due stand: for each rank, the places of its left token."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.places: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []

    def add(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> None:
        """Note the pairs that the vocabulary joins; a negative token is a border between words."""
        keys, ranks = self.vocabulary.pair_keys, self.vocabulary.pair_ranks
        pair = left * self.vocabulary.size + right
        nearest = np.searchsorted(keys[:-1], pair)
        found = np.flatnonzero(keys[nearest] == pair)
        if not len(found):
            return
        rank = ranks[nearest[found]]
        order = np.argsort(rank, kind="stable")
        rank, place = rank[order], place[found[order]]
        cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
        for r, a, b in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if r in self.places:
                self.places[r].append(place[a:b])
            else:
                self.places[r] = [place[a:b]]
                heapq.heappush(self.due, r)

    def lowest(self) -> tuple[int, np.ndarray]:
        """Take out the lowest rank that is due, with its places."""
        rank = heapq.heappop(self.due)
        places = self.places.pop(rank)
        return rank, places[0] if len(places) == 1 else np.concatenate(places)


def join_pairs(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The words' token ids end to end, and where each word's ids end.

    A join's rank is above those that made its parts (``Vocabulary`` checks it), so
    no join that is still due can arise below the rank at hand.
    """
    raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    token = vocabulary.id_of_byte[raw]
    token[stops] = BORDER
    after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
    index = PairIndex(vocabulary)
    index.add(token[:-1], token[1:], after[:-1] - 1)
    while index.due:
        rank, at = index.lowest()
        left, right, joined = vocabulary.joins[rank]
        # Earlier joins may have taken a token of the pair.
        at = at[token[at] == left]
        at = at[token[after[at]] == right]
        if left == right and len(at) > 1:
            at = every_other(np.sort(at), after)
        if not len(at):
            continue
        taken = after[at]
        following = after[taken]
        token[at], token[taken] = joined, TAKEN
        after[at], before[following] = following, at
        index.add(token[at], token[following], at)
        previous = before[at]
        # A neighbour that was joined just now has noted the pair already.
        previous = previous[token[previous] != joined]
        index.add(token[previous], np.full(len(previous), joined), previous)
    return token[token >= 0].astype(np.uint32), np.cumsum(token >= 0)[stops]


def every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of equal tokens in a row the first two are joined, then the next two, and so on."""
    number = np.arange(len(at))
    alone = np.append(True, after[at[:-1]] != at[1:])
    return at[(number - np.maximum.accumulate(np.where(alone, number, 0))) % 2 == 0]


class PairEncoder:
    """Encodes blocks of UTF-8 texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
        from tokenizers import Tokenizer

        self.vocabulary = Vocabulary(path)
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.known: dict[bytes, bytes] = {}

    def _words(self, chunk: bytes) -> list[bytes]:
        """A chunk's words, as the vocabulary's own rule splits it."""
        text = chunk.decode()
        letters = text[1:] if text[0] == " " else text
        if letters.isalpha() and max(letters) < OLD_LETTERS:
            return [chunk]
        byte_of = self.vocabulary.byte_of
        return [bytes([byte_of[c] for c in word]) for word, _ in self.splitter.pre_tokenize_str(text)]

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = {c: self._words(c) for c in chunks if c not in self.known}
        new = list({w for words in split.values() for w in words if w not in self.known})
        ids = {}
        if new:
            tokens, ends = join_pairs(new, self.vocabulary)
            data, ends = tokens.tobytes(), (ID_BYTES * ends).tolist()
            ids = {w: data[a:b] for w, a, b in zip(new, [0, *ends], ends)}
        found = {c: b"".join([ids[w] if w in ids else self.known[w] for w in words]) for c, words in split.items()}
        result = [found[c] if c in found else self.known[c] for c in chunks]
        # A word is its own only chunk, so both may be looked up by their bytes.
        self.known.update((w, x) for w, x in chain(ids.items(), found.items()) if len(w) <= REMEMBERED_BYTES)
        return result

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids begin (with the end of the last)."""
        parts, part_text = [], []
        for i, text in enumerate(texts):
            for part in self._around_special(text):
                parts.append(part)
                part_text.append(i)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        raw = np.frombuffer(b"".join(parts), np.uint8)
        starts = np.cumsum(lengths) - lengths
        cut = surely_begins(raw)
        cut[starts[lengths > 0]] = True
        cuts = np.flatnonzero(cut)
        codes, distinct = encoded(raw, np.diff(np.append(cuts, len(raw))))
        entries = self._chunk_entries(distinct.to_pylist())
        ids = np.frombuffer(b"".join(entries), np.uint32)
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // ID_BYTES
        first = np.cumsum(sizes) - sizes
        length = sizes[codes]
        end = np.cumsum(length)
        where = np.repeat(first[codes] - end + length, length) + np.arange(int(length.sum()))
        text_of_part = np.searchsorted(np.array(part_text), np.arange(len(texts) + 1))
        chunk = np.searchsorted(cuts, np.append(starts, len(raw))[text_of_part])
        return ids[where], np.concatenate(([0], end))[chunk]

    def _around_special(self, text: bytes) -> list[bytes]:
        """The text cut before and after each special token in it."""
        parts = [text]
        for special in self.vocabulary.special:
            if special in text:
                parts = [p for part in parts for p in _split_keeping(part, special)]
        return parts

    def _chunk_entries(self, chunks: list[bytes]) -> list[bytes]:
        special = self.vocabulary.special
        plain = iter(self._ids_of([c for c in chunks if c not in special]))
        return [array("I", [special[c]]).tobytes() if c in special else next(plain) for c in chunks]


def _split_keeping(text: bytes, mark: bytes) -> list[bytes]:
    parts = text.split(mark)
    return [p for part in parts[:-1] for p in (part, mark)] + parts[-1:]


def surely_begins(raw: np.ndarray) -> np.ndarray:
    """Marks bytes where a word surely begins, so that what lies between can be encoded by itself.

    These are white space after anything else, and a comma or full stop after a
    small letter.  Bytes that may end white space beyond ASCII are no such place.
    """
    space = IS_SPACE[raw]
    here, last = raw[1:], raw[:-1]
    second, third = (np.concatenate((np.zeros(n, np.uint8), last))[:len(last)] for n in (1, 2))
    other_space = (last >= 0x80) & ((second == 0xC2) | (third == 0xE1) | (third == 0xE2) | (third == 0xE3))
    control = (last >= 0x1C) & (last <= 0x1F)
    cut = space[1:] & ~space[:-1] & ~other_space & ~control
    cut |= (last >= 97) & (last <= 122) & ((here == 44) | (here == 46))
    return np.concatenate((np.zeros(min(1, len(raw)), bool), cut))


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each document's token ids: doc_id and ``ids``, unsigned 32-bit little-endian integers end to end.

    Special tokens that a text spells out get their own ids.  Null and empty texts
    have no ids; repeated rows are encoded repeatedly.
    """
    path = vocabulary or vocabulary_path()

    def run(batches):
        encode = PairEncoder(path)
        for batch in batches:
            for row, texts in blocks(batch.column("text"), ENCODED_TOGETHER):
                ids, first = encode(texts)
                data = memoryview(ids.astype("<u4")).cast("B") if len(ids) else b""
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)),
                     pa.array([bytes(data[ID_BYTES * a:ID_BYTES * b]) for a, b in zip(first.tolist(), first[1:].tolist())], pa.binary())],
                    ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary")


def decode_ids(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``tokens`` with the text that its column ``ids`` stands for, special tokens included, as ``text``.

    Bytes that are no UTF-8, as in a text cut within a character, become U+FFFD.
    Null ids give a null text.
    """
    path = vocabulary or vocabulary_path()
    kept = [f for f in tokens.schema.fields if f.name != "text"]

    def run(batches):
        token_bytes = np.array(Vocabulary(path).bytes_of_id, object)
        for batch in batches:
            for row, found in blocks(batch.column("ids")):
                part = batch.slice(row, len(found))
                texts = [b"".join(token_bytes[np.frombuffer(ids, "<u4")]).decode(errors="replace") if valid else None
                         for ids, valid in zip(found, part.column("ids").is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(texts, pa.string())],
                                                 [*(f.name for f in kept), "text"])

    schema = StructType([*kept, StructField("text", StringType())])
    return tokens.select(*(f.name for f in kept)).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all documents' token ids and of the texts that these decode to."""
    tokens = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"))
    return decode_ids(tokens).select(
        "doc_id", F.expr(f"octet_length(ids) div {ID_BYTES}").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
