"""Checks on raw response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body: Column | str) -> Column:
    """The body parsed once, as the only element of an array; null when it is not JSON.

    Typed fields are then taken with ``try_variant_get`` from ``$[0]``, so each
    body is parsed a single time however many fields are read.  An object that
    repeats a key is accepted if ``spark.sql.variant.allowDuplicateKeys`` is on.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit("]")))


def is_complete_json(body: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is one complete JSON value, white space around it allowed.

    The parser stops after the first value and ignores what follows, so the text
    is parsed inside brackets, which must close after it.  Several values would
    pass as elements of an array but not as the value of a key, so both must
    parse.  ``parsed`` reuses an earlier ``parse_body`` of the same text.
    """
    one = F.try_parse_json(F.concat(F.lit('{"v":'), _col(body), F.lit("}")))
    blank = ~_col(body).rlike(r"\S")
    return F.coalesce((parse_body(body) if parsed is None else parsed).isNotNull() & one.isNotNull() & ~blank, F.lit(False))


def is_json_array_text(body: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is a complete JSON array."""
    value = parse_body(body) if parsed is None else parsed
    return is_complete_json(body, value) & F.try_variant_get(value, "$[0]", "array<variant>").isNotNull()


def without_fields(body: Column | str, *names: str) -> Column:
    """The text with the values of these keys replaced by null, also where it is cut off."""
    keys = "|".join(names)
    value = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"?|[^\s",\[\]{}]++'
    return F.regexp_replace(_col(body), rf'"({keys})"\s*:\s*(?:{value})', '"$1":null')


def is_empty_json_container(body: Column | str) -> Column:
    """True for ``[]`` or ``{}``, blanks allowed."""
    return F.coalesce(_col(body).rlike(r"^\s*(\[\s*\]|\{\s*\})\s*$"), F.lit(False))
