"""Word rules for review comments: punctuation, splitting, stop and filler words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation replaced by a space before splitting: runs of two or more full
# stops, a double hyphen, and single punctuation and quote characters.
PUNCTUATION_PATTERN = r"""\.{2,}|--|[,:;@#$%&?!*()\[\]{}<>"`«»“”‘’„]"""

# Pieces are separated by runs of white space or Unicode separators
# (no-break spaces included).
SEPARATOR_PATTERN = r"[\s\p{Z}]+"

# Trailing full stops and apostrophes are stripped from each piece.
TRAILING_PATTERN = r"[.']+$"

# A kept piece consists of Unicode letters only; digits, hyphens and
# combining marks disqualify it.
LETTERS_PATTERN = r"^\p{L}+$"

# Standard Turkish stop words (the usual 53-word list).
TURKISH_STOP_WORDS = (
    "acaba ama aslında az bazı belki biri birkaç birşey biz bu çok çünkü da daha de defa diye "
    "eğer en gibi hem hep hepsi her hiç için ile ise kez ki kim mı mu mü nasıl ne neden nerde "
    "nerede nereye niçin niye o sanki şey siz şu tüm ve veya ya yani"
).split()

# Filler words of review text removed from the product report's word list.
FILLER_WORDS = "çok bir bi ama yani hiç ürün urun ve ederim teşekkür".split()

# The filtered report's longer filler list: the base list plus four more.
EXTENDED_FILLER_WORDS = FILLER_WORDS + "bile ben olarak sadece".split()

# Everything dropped from the report's word lists.
REMOVED_WORDS = sorted(set(TURKISH_STOP_WORDS) | set(FILLER_WORDS))
EXTENDED_REMOVED_WORDS = sorted(set(TURKISH_STOP_WORDS) | set(EXTENDED_FILLER_WORDS))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Replacing punctuation by a space and then splitting on separator runs gives
# the same pieces as splitting once on runs of separators or punctuation,
# since the two kinds of match never share a character.
PIECE_BREAK_PATTERN = rf"(?:[\s\p{{Z}}]|{PUNCTUATION_PATTERN})+"


def comment_pieces(comment: Column | str) -> Column:
    """The comment split into pieces at runs of separators and punctuation; null counts as ''."""
    return F.split(F.coalesce(_col(comment), F.lit("")), PIECE_BREAK_PATTERN)


def strip_trailing(piece: Column | str) -> Column:
    """A piece without trailing full stops and apostrophes."""
    return F.regexp_replace(_col(piece), TRAILING_PATTERN, "")


def is_letters(piece: Column | str) -> Column:
    """True when the piece is non-empty and made of Unicode letters only."""
    return _col(piece).rlike(LETTERS_PATTERN)


def lowercase(piece: Column | str) -> Column:
    """Default Unicode lowercasing, not the Turkish one (İ gives i and U+0307)."""
    return F.lower(_col(piece))
