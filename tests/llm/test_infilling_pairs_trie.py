"""Infilling examples, byte pairs and the conversation trie against plain Python, on rows made up here."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from ledgerline.llm import byte_pairs, infilling, prefix_trie

DOCS = "doc_id bigint, text string, n bigint, form string, output string, ids string, prefix_chars string"
TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, turns string, n_convs bigint"


def odd_texts():
    pick = random.Random(2)
    pieces = ["a", "b", "aa", "é", "日", "😀", " ", "  ", "\n", "\n\n", "\t", " ", "　", "\x1c", "'s", "'", "12", ".", ",", "<|endoftext|>", "́"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 60))) for _ in range(300)]
    return [None, "", "\n", "one line", "one line", "a<S>b\nc\n", "<P\n>x<\nS>\n" * 3, "ab" * 20_000 + "a" * 999, "Some line.\n" * 9000, *texts]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(odd_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "f", "o", "i", "p") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[6], (None, "x\ny", 1, "f", "o", "i", "p")], DOCS).repartition(3)


def expected_example(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_examples(docs, texts):
    made = infilling.fill_in_middle(docs)
    rows = made.withColumn("again", infilling.restored(made.output, made.form)).collect()
    assert len(rows) == len(texts) + 2
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        if r.doc_id is not None:
            text = texts[r.doc_id] or ""
            assert tuple(r)[1:6] == expected_example(r.doc_id, text)
            assert r.again == text


def test_texts_left_as_they_are(docs):
    assert {r.form for r in infilling.fill_in_middle(docs, cut_percent=0).collect()} == {"plain"}


@pytest.mark.parametrize("size", [1, 5, 4096])
def test_lines_found_in_blocks(texts, size):
    for text in filter(None, texts.values()):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text[:3000])
        index = infilling.LineIndex(text[:3000].encode(), size)
        assert index.lines == len(lines)
        for n in {0, 1, len(lines) // 2, len(lines)}:
            start = "".join(lines[:n])
            found, points = index.after(n)
            assert (text[:3000].encode()[:found], points) == (start.encode(), len(start))


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = (texts[r.doc_id] or "") if r.doc_id is not None else "x\ny"
        ids = [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_decoding_cut_characters_and_null(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    half = tokenizer.encode("😀", add_special_tokens=False).ids[0]
    rows = spark.createDataFrame([(1, None), (2, bytearray(half.to_bytes(4, "little")))], "doc_id int, ids binary")
    found = {r.doc_id: r.text for r in byte_pairs.decode_ids(rows).collect()}
    assert found == {1: None, 2: tokenizer.decode([half], skip_special_tokens=False)}


def made_up_conversations():
    """Sequences of (role, text) with shared beginnings, copies, one very long pair, and one without turns."""
    pick = random.Random(4)
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("", "hi", "été 😀")]
    made = {i: tuple(pick.choices(turns[:4], k=pick.randint(1, 5))) for i in range(150)}
    made |= {i: (turns[1], turns[2], turns[3]) for i in range(200, 260)}
    long = tuple(pick.choices(turns, k=70))
    return made | {300: long, 301: long[:50] + (turns[0],), 302: long, 303: long[:16], 999: ()}


def expected_trie(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in filter(None, members):
        children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in members[node] if conversations[c] == node)
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends(node).encode()).hexdigest()) for node, convs in members.items())


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 40])
def test_conversation_trie(spark, shard_turns):
    conversations = made_up_conversations()
    rows = [(c, i or None, role or None, text or None, "d", "t", 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "d", "t", 5)], TURNS).repartition(3)
    named = spark.createDataFrame([(999,), (999,), (1,), (None,)], "conv_id bigint")
    found = prefix_trie.conversation_trie(turns, named, shard_turns).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == expected_trie(conversations)


def test_empty_tables(spark):
    docs, turns = spark.createDataFrame([], DOCS), spark.createDataFrame([], TURNS)
    assert infilling.fill_in_middle(docs).collect() == []
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs)).collect() == []
    assert prefix_trie.conversation_trie(turns).collect() == []
