"""Column functions: tokenising, payload decoding, normalising and time buckets."""

from tallyline.functions.time import (
    day_end_ms,
    epoch_micros,
    interval_end_ms,
    micros_between,
    utc_date,
    utc_date_of_ms,
    utc_hour_start,
)
from tallyline.functions.tokens import (
    normalize_word,
    normalize_word_value,
    payload_is_valid,
    payload_text,
    split_tokens,
    token_count,
)

__all__ = [
    "day_end_ms",
    "epoch_micros",
    "interval_end_ms",
    "micros_between",
    "normalize_word",
    "normalize_word_value",
    "payload_is_valid",
    "payload_text",
    "split_tokens",
    "token_count",
    "utc_date",
    "utc_date_of_ms",
    "utc_hour_start",
]
