"""Column expressions shared by the jobs: time, visitor slots, words, text forms."""

from eventlens.functions.time import (
    seconds_ts, millis_ts, utc_day, floor_to, window_end_ts,
)
from eventlens.functions.slots import visitor_slot
from eventlens.functions.text import split_words, second_char, double_text
