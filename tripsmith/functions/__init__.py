"""Column functions: time-text parsing and the derived trip measures."""

from tripsmith.functions.measures import (
    avg_speed_mph,
    duration_exact,
    duration_whole,
    month_key,
    month_key_text,
    pickup_hour,
)
from tripsmith.functions.timetext import parse_time_text

__all__ = [
    "avg_speed_mph",
    "duration_exact",
    "duration_whole",
    "month_key",
    "month_key_text",
    "parse_time_text",
    "pickup_hour",
]
