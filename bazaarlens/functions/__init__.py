"""Column expressions used throughout the jobs; none needs a Python UDF."""

from bazaarlens.functions.calendar import (
    DEFAULT_TZ, MONTH_NAMES, WEEKDAY_NAMES, day_month_swapped, day_month_text,
    epoch_ms_to_local_date, month_name, month_start, review_date, weekday_index,
    weekday_name,
)
from bazaarlens.functions.json import (
    is_complete_json, is_empty_json_container, is_json_array_text, parse_body,
)
from bazaarlens.functions.ratings import percent_label, round_rating, share_pct, star_bucket
from bazaarlens.functions.text import (
    EXTENDED_FILLER_WORDS, EXTENDED_REMOVED_WORDS, FILLER_WORDS, REMOVED_WORDS,
    TURKISH_STOP_WORDS, comment_pieces, is_letters, lowercase, strip_trailing,
)
from bazaarlens.functions.urls import SITE_ORIGIN, STORE_ID_PATTERN, absolute_link, extract_store_id
from bazaarlens.functions.votes import CARGO_VOTE, SELLER_VOTE, vote_rate

__all__ = [
    "DEFAULT_TZ", "MONTH_NAMES", "WEEKDAY_NAMES", "day_month_swapped", "day_month_text",
    "epoch_ms_to_local_date", "month_name", "month_start", "review_date", "weekday_index",
    "weekday_name", "is_complete_json", "parse_body", "is_empty_json_container", "is_json_array_text",
    "percent_label", "round_rating", "share_pct", "star_bucket", "EXTENDED_FILLER_WORDS",
    "EXTENDED_REMOVED_WORDS", "FILLER_WORDS", "REMOVED_WORDS", "TURKISH_STOP_WORDS",
    "comment_pieces", "is_letters", "lowercase", "strip_trailing", "SITE_ORIGIN",
    "STORE_ID_PATTERN", "absolute_link", "extract_store_id", "CARGO_VOTE", "SELLER_VOTE",
    "vote_rate",
]
