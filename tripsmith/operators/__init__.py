"""DataFrame operators of the trip job: cleanse, dedup and zone enrichment."""

from tripsmith.operators.cleanse import (
    REJECT_REASONS,
    drop_incomplete,
    is_complete,
    is_positive,
    keep_positive,
    reject_reason,
)
from tripsmith.operators.dedup import dedup_by_key, dedup_rows, dedup_rows_within
from tripsmith.operators.zones import attach_zone, zones_are_broadcastable

__all__ = [
    "REJECT_REASONS",
    "attach_zone",
    "dedup_by_key",
    "dedup_rows",
    "dedup_rows_within",
    "drop_incomplete",
    "is_complete",
    "is_positive",
    "keep_positive",
    "reject_reason",
    "zones_are_broadcastable",
]
