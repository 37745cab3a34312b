"""Token ids of many texts at once, by a given tokenizer file.

The tokenizer never joins characters across white space, nor a letter with a
full stop or comma after it.  So each distinct word of a block is encoded once
and its ids are copied to wherever it stands.
"""

import os
import unicodedata
from array import array

import numpy as np

from ledgerline.llm.words import Words, encoded

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Words whose ids a task remembers between blocks.
REMEMBERED_WORDS = 500_000


def byte_letters() -> dict[int, int]:
    """The characters that stand for bytes in the vocabulary: a printable byte for
    itself, the others for 256 and up in their order."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Encodes blocks of UTF-8 texts; each text ends with ``END_ID``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.known: dict[bytes, bytes] = {}

    def _plain(self, word: bytes) -> bytes | None:
        """The ids of a word that is all lower-case letters, which needs no normalizing; else None."""
        text = word.decode()
        if not text.isalpha():
            return None
        if not text.isascii():
            if text != text.lower() or not unicodedata.is_normalized("NFC", text):
                return None
            text = word.decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _ids_of(self, distinct: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = {w: self._plain(w) for w in distinct if w not in self.known}
        mixed = [w for w, ids in new.items() if ids is None]
        self.known.update(new)
        self.known.update(zip(mixed, self._encode(mixed)))
        return [self.known[w] for w in distinct]

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids begin (with the end of the last)."""
        # A text that spells a special token is encoded whole, as that token may join words.
        special = {i: t for i, t in enumerate(texts) if b"<|" in t}
        words = Words([b"" if i in special else t.lower() for i, t in enumerate(texts)])
        raw = words.raw
        cuts = np.flatnonzero((raw[:-1] >= 97) & (raw[:-1] <= 122) & ((raw[1:] == 44) | (raw[1:] == 46))) + 1
        begin, end = (np.sort(np.concatenate((x, cuts))) for x in (words.begin, words.end))
        codes, distinct = encoded(raw[~words.space], end - begin)
        entries = [*self._ids_of(distinct.to_pylist()), array("I", [END_ID]).tobytes(),
                   *(x + array("I", [END_ID]).tobytes() for x in self._encode(list(special.values())))]
        last = np.full(len(texts), len(distinct), np.int64)
        last[list(special)] = len(distinct) + 1 + np.arange(len(special))
        stops = np.searchsorted(begin, words.text_begin[1:])
        codes = np.insert(codes.astype(np.int64), stops, last)

        ids = np.frombuffer(b"".join(entries), np.uint32)
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        starts = np.cumsum(sizes) - sizes
        length = sizes[codes]
        out_end = np.cumsum(length)
        where = np.repeat(starts[codes] - out_end + length, length)
        where += np.arange(len(where))
        return ids[where], np.concatenate(([0], out_end[stops + np.arange(len(texts))]))
