"""Column expressions shared by every profile; all are built-in Spark expressions."""

from playmart.functions.casts import decimal_text, integer_text, whole_number_text
from playmart.functions.predicates import digit_user_id, is_play, names_artist
from playmart.functions.time import (
    calendar_parts,
    epoch_ms_to_seconds,
    epoch_ms_to_timestamp,
    weekday_mon0,
    weekday_sun0,
    weekday_sun1,
)

__all__ = [
    "calendar_parts", "decimal_text", "digit_user_id", "epoch_ms_to_seconds",
    "epoch_ms_to_timestamp", "integer_text", "is_play", "names_artist",
    "weekday_mon0", "weekday_sun0", "weekday_sun1",
    "whole_number_text",
]
