"""Vote picking from seller review rating arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SELLER_VOTE = "SELLER"
CARGO_VOTE = "CARGO"


def vote_rate(ratings: Column | str, vote_type: str) -> Column:
    """``vote.rate`` of the first element whose ``voteType`` equals ``vote_type`` exactly.

    Null when the array is null or holds no such element (``get`` returns null
    past the end, where ``element_at`` would fail under ANSI mode).
    """
    arr = F.col(ratings) if isinstance(ratings, str) else ratings
    first = F.get(F.filter(arr, lambda x: x["voteType"] == F.lit(vote_type)), 0)
    return first["vote"]["rate"]
