"""Column expressions for time labels, customer segments and rule labels.

Segment thresholds are decided on exact integer counts, never on rounded or
floating values, so a boundary case lands in the same segment on any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Weekday names, order_dow 0 (Sunday) to 6 (Saturday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

#: Parts of the day: (label, first hour, last hour); any other hour is Evening.
DAY_PARTS = (("Night", 0, 5), ("Morning", 6, 11), ("Afternoon", 12, 17))
OTHER_DAY_PART = "Evening"
DAY_PART_NAMES = ("Night", "Morning", "Afternoon", "Evening")

FREQUENCY_SEGMENTS = ("frequent", "regular", "rare")
REORDER_SEGMENTS = ("loyal", "balanced", "explorer")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def part_of_day(hour: Column | str) -> Column:
    """0-5 Night, 6-11 Morning, 12-17 Afternoon; anything else, NULL included, Evening."""
    h = _col(hour)
    expr = None
    for label, lo, hi in DAY_PARTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_DAY_PART)


def day_name(dow: Column | str) -> Column:
    """0 Sunday ... 6 Saturday; any other value or NULL gives NULL."""
    d = _col(dow)
    expr = None
    for i, name in enumerate(WEEKDAY_NAMES):
        expr = F.when(d == i, name) if expr is None else expr.when(d == i, name)
    return expr


def time_slot_label(day: Column | str, part: Column | str) -> Column:
    """Weekday name, a space and the part of day, e.g. ``Monday Morning``.

    NULL when the weekday name is NULL.
    """
    d, p = _col(day), _col(part)
    return F.when(d.isNotNull(), F.concat_ws(" ", d, p))


def frequency_category(gap_sum: Column | str, gap_count: Column | str) -> Column:
    """Segment by the exact mean gap m = sum / count.

    m <= 4 frequent; 5 <= m <= 10 regular; otherwise rare, so a mean strictly
    between 4 and 5 is rare. Compared as integers: s <= 4c, 5c <= s <= 10c.
    """
    s, c = _col(gap_sum), _col(gap_count)
    return (F.when(s <= c * 4, "frequent")
            .when((s >= c * 5) & (s <= c * 10), "regular")
            .otherwise("rare"))


def reorder_category(reordered: Column | str, lines: Column | str) -> Column:
    """Segment by the unrounded share p = 100 r / n.

    p >= 80 loyal; 40 <= p <= 79.99 balanced; otherwise explorer (so
    79.99 < p < 80 and a NULL share are explorer). Compared as integers.
    """
    r, n = _col(reordered), _col(lines)
    return (F.when(r * 5 >= n * 4, "loyal")
            .when((r * 10 >= n * 4) & (r * 10000 <= n * 7999), "balanced")
            .otherwise("explorer"))


def percent_reordered(reordered: Column | str, lines: Column | str) -> Column:
    """100 r / n rounded half up to two places, as ``decimal(5,2)``.

    Hundredths are computed in integers, floor((20000 r + n) / (2 n)), so the
    rounding never depends on floating-point ties.
    """
    r, n = _col(reordered).cast("long"), _col(lines).cast("long")
    hundredths = floor_div(r * 20000 + n, n * 2).cast("decimal(20,0)")
    return (hundredths / F.lit(100)).cast("decimal(5,2)")


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor division of non-negative ``a`` by positive ``b``."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def trunc_div(a: Column | str, b: Column | str) -> Column:
    """Exact integer division truncated toward zero (``b`` positive)."""
    a, b = _col(a).cast("long"), _col(b).cast("long")
    return (F.signum(a).cast("long") * floor_div(F.abs(a), b))


def rule_label(antecedents: Column | str, consequents: Column | str) -> Column:
    """``A, B → C``: each side joined with ', ', the sides with ' → '."""
    return F.concat(F.array_join(_col(antecedents), ", "), F.lit(" → "),
                    F.array_join(_col(consequents), ", "))
