"""Passages of benchmark questions and answers inside training documents.

Texts are lower-cased (A to Z) and cut into words of ASCII letters, digits and
non-ASCII characters.  Every run of ``window`` consecutive words of a benchmark
item, or the whole item if it is shorter, is a pattern.  One Aho-Corasick
automaton holds all patterns, so a document is scanned once however many items
there are; matches are mapped back to character offsets of the original text.

The benchmark is broadcast in blocks of bounded size.  A benchmark beyond one
block is scanned block after block in the same tasks, so no size is too large.
"""

from __future__ import annotations

import math
import re
from itertools import pairwise

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.texts import add_columns

BLOCK_BYTES = 512 << 10  # an automaton takes some 400 times its text
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
_RESULTS = ("n_words long, n_hit long, items array<string>, hit_words array<int>, "
            "hit_spans array<struct<start: int, end: int>>")
_AUTOMATA: dict[int, ahocorasick.Automaton | None] = {}


def words(text: bytes | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or b"").translate(_PLAIN).split()


def patterns(items: list[tuple[str | None, bytes]], window: int) -> dict[str, tuple[int, list[str]]]:
    """Each pattern with its number of words and the items it comes from."""
    found: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        tokens = words(text)
        size = min(window, len(tokens))
        for i in range(len(tokens) - size + 1 if size else 0):
            key = (b" " + b" ".join(tokens[i:i + size]) + b" ").decode("latin-1")
            owners = found.setdefault(key, (size, []))[1]
            if item is not None and item not in owners:
                owners.append(item)
    return found


def _automaton(shared) -> ahocorasick.Automaton | None:
    key = shared.value[0]
    if key not in _AUTOMATA:
        built = ahocorasick.Automaton()
        for pattern, owners in patterns(*shared.value[1:]).items():
            built.add_word(pattern, owners)
        built.make_automaton()
        _AUTOMATA.clear()
        _AUTOMATA[key] = built if len(built) else None
    return _AUTOMATA[key]


def _scan(automaton, text: bytes | None, hit: np.ndarray | None, items: set[str]) -> tuple[int, np.ndarray | None]:
    """Mark the words covered by a pattern, as a run of 0 and 1 per word, and add the items found."""
    tokens = words(text)
    if automaton is None or not tokens:
        return len(tokens), hit
    line = b" " + b" ".join(tokens) + b" "
    found = list(automaton.iter(line.decode("latin-1")))
    if found:
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        ends = np.searchsorted(gaps, [end for end, _ in found])
        steps = np.zeros(len(tokens) + 1, np.int64)
        np.add.at(steps, ends, -1)
        np.add.at(steps, ends - [size for _, (size, _) in found], 1)
        covered = np.cumsum(steps[:-1]) > 0
        hit = covered if hit is None else hit | covered
        for _, (_, owners) in found:
            items.update(owners)
    return len(tokens), hit


def _spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets of the runs of hit words in the original text."""
    places = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))]
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    return [(places[a][0], places[b - 1][1]) for a, b in list(pairwise(edges))[::2]]


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with the benchmark passages found in each text.

    Adds ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids of the
    items found, sorted as strings) and ``hit_spans`` (start and end character
    of each passage); existing columns of these names are replaced.  Null and
    empty texts have no words and no hits.  The words of items
    without an id are hit too, but no id is listed for them.  Items without a
    word are left out; repeated items count once.
    """
    spark = documents.sparkSession
    usable = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("binary").alias("body"))
    usable = usable.where("body is not null").distinct()
    size = usable.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    out = documents
    for block in range(blocks):
        held = usable.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        rows = [(r["item"], bytes(r["body"])) for r in held]
        shared = spark.sparkContext.broadcast((hash((block, *rows)), rows, window))
        out = add_columns(out, text, _RESULTS, _pass(shared, text, first=block == 0))
    return out.drop("hit_words")


def _pass(shared, text: str, first: bool):
    def compute(texts, rows):
        automaton = _automaton(shared)
        out = {name: [] for name in ("n_words", "n_hit", "items", "hit_words", "hit_spans")}
        for i, body in enumerate(texts):
            hit, items = None, set()
            if not first:
                items = set(rows.column("items")[i].as_py())
                if before := rows.column("hit_words")[i].as_py():
                    hit = np.zeros(len(words(body)), bool)
                    hit[before] = True
            n, hit = _scan(automaton, body, hit, items)
            out["n_words"].append(n)
            out["n_hit"].append(0 if hit is None else int(hit.sum()))
            out["items"].append(sorted(items))
            out["hit_words"].append([] if hit is None else np.flatnonzero(hit).tolist())
            out["hit_spans"].append([] if hit is None else [{"start": a, "end": b} for a, b in _spans(body, hit)])
        return out

    return compute
