"""Packing, archives and chat formatting by exact round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
from hypothesis import given, strategies as st
from tokenizers import Tokenizer

from assayframe.llm import chat, packing, warc


def test_pieces_and_places(spark):
    texts = [None, "", "a <|endoftext|> b", "Ünïcode  \n\n  spaces\t", "word " * 9000, "it's 123 we'll " * 400, "x"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pieces = packing.token_pieces(docs)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        got = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(ids.get(r["doc_id"], [])) and r["length"] == len(got)
        assert r["piece"] == 0 or len(got) == packing.CAPACITY
        ids.setdefault(r["doc_id"], []).extend(got)
    assert ids == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    rows = packing.pack(pieces).collect()
    assert sorted((r["doc_id"], r["piece"]) for r in rows) == sorted((r["doc_id"], r["piece"]) for r in pieces.collect())
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.CAPACITY
    assert packing.pack(pieces.limit(0)).count() == 0


def test_very_long_white_space(spark):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000]
    pieces = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        ids = b"".join(r["ids"] for r in sorted(pieces, key=lambda r: r["piece"]) if r["doc_id"] == k)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_partitions_exchange_what_does_not_fit(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 15)
    rng = random.Random(3)
    lengths = [(rng.randrange(1, 1500),) for _ in range(200)]
    rows = packing.pack(spark.createDataFrame(lengths, "length bigint")).collect()
    assert sorted(r["length"] for r in rows) == sorted(n for n, in lengths)
    lengths = np.array([n for n, in lengths])
    at_once = len(packing.best_fit(lengths)[2])
    assert packing.lower_bound(lengths) <= len({r["sequence_id"] for r in rows}) <= at_once + 200 // 15 + 1  # less than one sequence is lost to each partition


@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_lower_bound_holds(lengths):
    def fewest(rest, rooms):
        if not rest:
            return len(rooms)
        n, rest = rest[0], rest[1:]
        tries = {tuple(sorted([*rooms[:k], r - n, *rooms[k + 1 :]])) for k, r in enumerate(rooms) if r >= n}
        return min(fewest(rest, t) for t in [*tries, (*rooms, 12 - n)])

    best = fewest(sorted(lengths, reverse=True), ())
    sequence, offset, held = packing.best_fit(np.array(lengths), 12)
    assert packing.lower_bound(np.array(lengths), 12) <= best <= len(held)
    assert max(held) <= 12 and np.bincount(sequence, lengths).tolist() == held.tolist()


def test_archives(spark, tmp_path):
    page = "<p>WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" + "ä" * 100
    rows = [(4, "http://b.example/x", page), (2, "http://a.example/", page), (2, None, ""), (9, "http://B.example/a\nb", "short"), (8, "x", "short"), (None, "y", page), (7, "z", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    found = warc.capture_histories(warc.read_archives(spark, str(tmp_path / "w"))).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    kind = lambda k, t: ("revisit", 2) if t == page and k != 2 else ("response", None)
    expected = [(k, len((t or "").encode()), digest(t), *kind(k, t)) for k, _, t in rows]
    assert sorted(map(str, ((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found))) == sorted(map(str, expected))
    assert [r["url_key"] for r in found] == sorted(r["url_key"] for r in found)


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree(runs):
    assert list(warc.loser_tree(runs)) == sorted(x for r in runs for x in r)


PARTS = st.lists(st.sampled_from([*chat.MARKS, "\\", "<", "[", " ", "\n", "ä", "/s>", "INST]"])).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", ""]) | PARTS, PARTS), min_size=1, max_size=5))
def test_chat_round_trip(turns):
    reader = chat.Reader(1)
    for role, text in turns:
        for segment, loss in chat.turn_segments(role, text):
            reader.read(segment, loss, True)
    learnt = "".join(text for role, text in turns if role == "assistant")
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    result = reader.result()
    assert result[1:3] == (len(turns), hashlib.sha256(said.encode()).hexdigest())
    assert result[3:5] == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_conversations(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "assistant", None), (None, 0, "user", "x"), (1, 1, "assistant", "b")]
    talks = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    out = {r["conv_id"]: r for r in chat.read_conversations(chat.formatted_segments(talks)).collect()}
    assert {k: (r["n_turns"], r["valid"], r["loss_chars"]) for k, r in out.items()} == {1: (3, False, 2), 2: (1, False, 0), None: (1, True, 0)}
    assert chat.read_conversations(chat.formatted_segments(talks.limit(0))).count() == 0
