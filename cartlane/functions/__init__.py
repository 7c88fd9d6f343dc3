"""Column expressions: labels, segments and formatted rules."""

from .labels import (
    day_name,
    frequency_category,
    part_of_day,
    percent_reordered,
    reorder_category,
    rule_label,
    time_slot_label,
)

__all__ = [
    "day_name", "frequency_category", "part_of_day", "percent_reordered",
    "reorder_category", "rule_label", "time_slot_label",
]
