"""Column expressions shared by batch and streaming jobs."""

from textscreen.functions.text import (
    DEFAULT_EXTRA_STOP_WORDS,
    SEPARATOR_RUN,
    english_stop_words,
    message_key,
    token_array,
    token_set,
    unicode_lower,
)
from textscreen.functions.metrics import (
    half_up_percentage,
    utc_day,
    utc_hour,
    utc_minute,
    utc_instant,
)

__all__ = [
    "DEFAULT_EXTRA_STOP_WORDS",
    "SEPARATOR_RUN",
    "english_stop_words",
    "half_up_percentage",
    "message_key",
    "token_array",
    "token_set",
    "unicode_lower",
    "utc_day",
    "utc_hour",
    "utc_instant",
    "utc_minute",
]
