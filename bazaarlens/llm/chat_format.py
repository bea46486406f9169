"""Conversations as training text that can be read back turn by turn.

A turn is written as::

    ### Assistant:
    its text
    </turn>

``### Name:`` and ``</turn>`` are the template's control strings.  Every turn
is parsed again as soon as it is written.  If that doesn't give the same role
and text, because the text holds control strings of its own, they are escaped
with a backslash, which the parser takes away.  Roles other than lower-case
words are written as ``=`` and their percent-encoded name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bazaarlens.llm.ordered import arrow_batches, arrow_rows, hash_groups, in_order
from bazaarlens.session import ship_package

#: Characters after which a conversation goes on in another row.
SECTION_CHARS = 1 << 20

_END = "</turn>"
_NAME = r"(?:[A-Z][a-z_]*|=[A-Za-z0-9_.~%-]*)"
_CONTROL = rf"(?:### {_NAME}:|{_END})"
_HEADER = re.compile(rf"### ({_NAME}):\n")
_FREE = re.compile(rf"(?<!\\){_CONTROL}")
_PLAIN = re.compile(rf"(?<!\\)(\\*{_CONTROL})")
_ESCAPED = re.compile(rf"(?<!\\)\\(\\*{_CONTROL})")


def escape(text: str) -> str:
    """Put a backslash before every control string (and the backslashes it has)."""
    return _PLAIN.sub(r"\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text and place (start, end) of every turn in formatted text; a ValueError if it isn't of the template."""
    place = 0
    while place < len(text):
        header = _HEADER.match(text, place)
        control = header and _FREE.search(text, header.end())
        if not control or control[0] != _END or control.start() == header.end() or text[control.start() - 1] != "\n" or text[control.end():control.end() + 1] != "\n":
            raise ValueError(f"no complete turn at character {place}")
        name, start, end = header[1], header.end(), control.start() - 1
        yield unquote(name[1:]) if name[0] == "=" else name.lower(), unescape(text[start:end]), start, end
        place = control.end() + 1


def _reads_back(rendered: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse_turns(rendered)] == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends."""
    name = role.capitalize() if re.fullmatch("[a-z][a-z_]*", role) else "=" + quote(role, safe="")
    header = f"### {name}:\n"
    for content in (text, escape(text)):
        rendered = f"{header}{content}\n{_END}\n"
        if _reads_back(rendered, role, text):
            return rendered, len(header), len(header) + len(content)
    raise ValueError(f"a turn of {role!r} can't be read back")


def format_conversations(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``turn``, ``role``, ``text``) as one formatted text per conversation.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss``: the
    places in ``text``, counted in characters, that hold what the assistant
    says.  A very long conversation fills several rows, to be joined in the
    order of ``part``, and may come from several tasks.  Rows stay in order.

    Turns run by ``turn``, nulls first, and equal ones by role and text, so
    repeated rows stay repeated.  A null role or text is empty.  Rows without
    ``conv_id`` form one conversation without an id.  Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([turns.schema["conv_id"], T.StructField("part", T.LongType()), T.StructField("n_turns", T.LongType()),
                           T.StructField("text", T.StringType()), T.StructField("loss", T.ArrayType(place))])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sections() -> Iterator[tuple[int, tuple]]:
            part = TaskContext.get().partitionId() << 32
            for conv_id, group in groupby(arrow_rows(batches), lambda row: row[0]):
                pieces, loss, size = [], [], 0
                for _, _, role, text in group:
                    if size >= SECTION_CHARS:
                        yield size, (conv_id, part, len(pieces), "".join(pieces), loss)
                        pieces, loss, size, part = [], [], 0, part + 1
                    piece, start, end = format_turn(role, text)
                    if role == "assistant":
                        loss.append({"start": size + start, "end": size + end})
                    pieces.append(piece)
                    size += len(piece)
                yield size, (conv_id, part, len(pieces), "".join(pieces), loss)
                part += 1

        return arrow_batches(sections(), arrow_schema)

    return in_order(rows, ["conv_id", "turn", "role"], ["text"]).mapInArrow(run, schema)


def checksums(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return sizes and digests of what they hold.

    ``formatted`` comes from ``format_conversations``, in its order.  Returns
    per conversation: ``n_turns``; ``turns_sha256`` over role, line feed, text,
    line feed of every turn; ``loss_chars`` and ``loss_sha256`` of the text
    under the loss mask; and ``formatted_chars``.
    """
    key = formatted.schema["conv_id"]
    contents, sums = ["turns_sha256", "loss_sha256"], ["n_turns", "loss_chars", "formatted_chars"]
    schema = T.StructType([key, *[T.StructField(n, T.BinaryType()) for n in contents], *[T.StructField(n, T.LongType()) for n in sums]])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple[int, tuple]]:
            for conv_id, text, places in arrow_rows(batches):
                turns = [f"{role}\n{said}\n" for role, said, _, _ in parse_turns(text)]
                learnt = "".join(unescape(text[p["start"]:p["end"]]) for p in places)
                yield 2 * len(text), (conv_id, "".join(turns).encode(), learnt.encode(), len(turns), len(learnt), len(text))

        return arrow_batches(read(), arrow_schema)

    return hash_groups(formatted.select("conv_id", "text", "loss").mapInArrow(run, schema), ["conv_id"], contents, sums)
