"""Formatted conversations and shared beginnings, against plain Python on small rows made up for the tests."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings, strategies as st

from bazaarlens.llm import chat_format, ordered, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, part string, place int"
CONTROL = st.lists(st.sampled_from(["\\", "### ", "User:", "Assistant:", "### =a:", "</turn>", "\n", "x", " ", "###"]), max_size=12).map("".join)


@given(CONTROL, CONTROL)
@settings(max_examples=500, deadline=None)
def test_every_turn_reads_back(role, text):
    rendered, start, end = chat_format.format_turn(role, text)
    assert chat_format.unescape(rendered[start:end]) == text
    assert [turn[:2] for turn in chat_format.parse_turns(rendered * 2)] == [(role, text)] * 2


def test_only_conflicting_text_is_escaped():
    assert "### Hello </turn" in chat_format.format_turn("user", "### Hello </turn")[0]
    assert "\n\\</turn>\n" in chat_format.format_turn("user", "</turn>")[0]


def test_text_outside_the_template_is_refused():
    for text in ("hello", "### User:\nhello", "### User:\n</turn>\n", "### User:\na\n### User:\nb\n</turn>\n"):
        with pytest.raises(ValueError):
            list(chat_format.parse_turns(text))


def conversations(spark, conv, columns=TURNS):
    return spark.createDataFrame([(c, t, r, x, "p", 1) for c, turns in conv.items() for t, r, x in turns], columns)


def in_turn(turns):
    return [(r or "", x or "") for _, r, x in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))]


ODD = {1: [(None, "user", "first"), (2, "assistant", "</turn>"), (2, "assistant", "</turn>"), (1, None, None)],
       2: [(0, "assistant", "")], None: [(0, "user", "no id"), (1, "assistant", "### User:")], 3: [(i, "assistant", f"word{i} \\") for i in range(300)]}


@pytest.mark.parametrize("section", [50, 1 << 20])
def test_checksums_of_conversations_in_one_or_many_parts(spark, monkeypatch, section):
    monkeypatch.setattr(chat_format, "SECTION_CHARS", section)
    monkeypatch.setattr(ordered, "PIECE_BYTES", section)
    read = {r.conv_id: r for r in chat_format.checksums(chat_format.format_conversations(conversations(spark, ODD))).collect()}
    assert read.keys() == ODD.keys()
    for c, turns in ODD.items():
        turns = in_turn(turns)
        learnt = "".join(x for r, x in turns if r == "assistant")
        assert (read[c].n_turns, read[c].loss_chars) == (len(turns), len(learnt))
        assert read[c].turns_sha256 == sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert read[c].loss_sha256 == sha256(learnt.encode()).hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert chat_format.checksums(chat_format.format_conversations(none)).count() == 0
    assert prefix_trie.prefix_trie(none).count() == 0


def trie_by_hand(conv):
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(conv):
        for d in range(len(conv[c]) + 1):
            members[tuple(conv[c][:d])].append(c)
            if d:
                children[tuple(conv[c][:d - 1])].add(tuple(conv[c][:d]))
    leaves, saved, rows = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conv[c]) == len(node))
        rows[members[node][0], len(node)] = (members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node],
                                             saved[node], sha256(ends.encode()).hexdigest())
    return rows


@pytest.mark.parametrize("chapter", [2, 1024])
def test_trie_equals_one_built_by_hand(spark, monkeypatch, chapter):
    monkeypatch.setattr(prefix_trie, "_CHAPTER", chapter)
    draw = random.Random(5)
    long = [(i, "user", f"word {i % 7}") for i in range(70)]
    conv = {c: [(i, draw.choice(["user", "assistant"]), "a b " * draw.randint(0, 1)) for i in range(draw.randint(1, 12))] for c in range(60)}
    conv |= {100: long, 101: long[:8], 102: long[:40] + [(40, "user", "other end")], 103: long, 104: long[:16], 105: [(None, None, None), (1, "user", "x")]}
    alone = spark.createDataFrame([(200,), (100,), (None,)], "conv_id long")
    rows = prefix_trie.prefix_trie(conversations(spark, conv), alone).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in rows} == trie_by_hand({c: in_turn(t) for c, t in conv.items()} | {200: []})
    assert len(rows) == len({(r.conv_id, r.depth) for r in rows})


def test_numbers_go_on_across_partitions(spark):
    rows = spark.range(4000).selectExpr("id % 3 * id % 2 AS key", "id AS at", "'x' AS text")
    numbered = ordered.number_rows(rows, "key", ["at"], [], "n").collect()
    expected = defaultdict(list)
    for row in sorted(numbered, key=lambda r: r["at"]):
        expected[row["key"]].append(row["n"])
    assert all(numbers == list(range(1, len(numbers) + 1)) for numbers in expected.values())
