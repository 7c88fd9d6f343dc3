"""Cube operators over the star: members, slices, cross-tabs, ranked tuples,
roll-ups and stored summaries.

A *cube line* is a fact row whose user, product and time keys all have a
dimension row. The measure ``line_count`` counts cube lines (the fact's grain
is one order line); ``order_count`` counts distinct orders among them.
Cross-tabs keep every member of the row attribute, with NULL (not 0) in empty
cells, and take their column values from the dimension, never from the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import time_slot_label
from .joins import (
    DEFAULT_BROADCAST_ROWS,
    HOT_KEY_SHARE,
    broadcast_if_small,
    fits_broadcast,
    join_dimension,
)
from .runs import pack_runs, unpack_runs

#: Attribute -> dimension it belongs to.
ATTRIBUTES = {
    "frequency_category": "dim_user",
    "reorder_category": "dim_user",
    "part_of_day_category": "dim_time",
    "time_slot_label": "dim_time",
    "day_of_week_name": "dim_time",
    "order_hour_of_day": "dim_time",
    "order_dow": "dim_time",
    "department": "dim_product",
    "aisle": "dim_product",
    "product_name": "dim_product",
}

#: Measures by name.
MEASURES = {
    "line_count": lambda: F.count(F.lit(1)),
    "order_count": lambda: F.count_distinct("order_id"),
    "reordered_lines": lambda: F.count_if(F.col("reordered")),
    "users": lambda: F.count_distinct("user_id"),
}


def measure(name_or_col: str | Column) -> Column:
    """A named measure, or any aggregate ``Column`` passed through."""
    if isinstance(name_or_col, Column):
        return name_or_col
    return MEASURES[name_or_col]().alias(name_or_col)


class Cube:
    """Cube over a star (any object with ``fact_orders``, ``dim_user``,
    ``dim_product`` and ``dim_time`` DataFrames)."""

    def __init__(self, star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 hot_share: float = HOT_KEY_SHARE):
        self.star = star
        self.max_broadcast_rows = max_broadcast_rows
        self.hot_share = hot_share
        self._lines: DataFrame | None = None
        self._pt_lines: DataFrame | None = None

    # -- dimensions -------------------------------------------------------
    @property
    def dim_time(self) -> DataFrame:
        t = self.star.dim_time
        return t.withColumn("time_slot_label",
                            time_slot_label("day_of_week_name", "part_of_day_category"))

    def dimension(self, name: str) -> DataFrame:
        return self.dim_time if name == "dim_time" else getattr(self.star, name)

    @property
    def product_time_lines(self) -> DataFrame:
        """Fact lines joined to their time and product rows (user not yet checked)."""
        if self._pt_lines is None:
            self._pt_lines = self._with_time_and_product(self.star.fact_orders)
        return self._pt_lines

    def _with_time_and_product(self, fact: DataFrame) -> DataFrame:
        counts = getattr(self.star, "row_counts", {})
        times = broadcast_if_small(self.dim_time, self.max_broadcast_rows, counts.get("dim_time"))
        return join_dimension(fact.join(times, "time_id"), self.star.dim_product, "product_id", "inner",
                              self.max_broadcast_rows, self.hot_share, counts.get("dim_product"))

    def users_fit_broadcast(self) -> bool:
        counts = getattr(self.star, "row_counts", {})
        return fits_broadcast(self.star.dim_user, self.max_broadcast_rows, counts.get("dim_user"))

    def cells(self, by: list[str], measures=("line_count",), **members) -> DataFrame:
        """Additive measures (and distinct orders) grouped by attributes.

        When the customer dimension fits a broadcast (checked by row count),
        lines are joined to it without a shuffle. When it does not, only the
        keys that the measures need are shuffled to their customer, with a
        customer's neighbouring lines packed into one row; time and product
        rows are joined afterwards.
        """
        if self.users_fit_broadcast():
            lines = self.slice(None, **members)
            return lines.groupBy(*by).agg(*[measure(m) for m in measures])
        user_attrs = {a for a in [*by, *members] if ATTRIBUTES[a] == "dim_user"}
        users = self.slice(self.star.dim_user, **{a: m for a, m in members.items() if a in user_attrs})
        keys = ["product_id", "time_id", *(["order_id"] if "order_count" in measures else []),
                *(["reordered"] if "reordered_lines" in measures else [])]
        packed = pack_runs(self.star.fact_orders.select("user_id", *keys), ["user_id"])
        fact = unpack_runs(packed.join(users.select("user_id", *sorted(user_attrs)), "user_id"), keys)
        lines = self.slice(self._with_time_and_product(fact),
                           **{a: m for a, m in members.items() if a not in user_attrs})
        return lines.groupBy(*by).agg(*[measure(m) for m in measures])

    @property
    def lines(self) -> DataFrame:
        """Cube lines joined to all three dimensions.

        Time rows are broadcast; the product join is size-checked and splits
        hot products; the customer dimension is broadcast when its row count
        allows, otherwise the join shuffles by ``user_id``, whose groups are
        bounded by one customer's orders.
        """
        if self._lines is None:
            users = self.star.dim_user
            if self.users_fit_broadcast():
                users = F.broadcast(users)
            self._lines = self.product_time_lines.join(users, "user_id")
        return self._lines

    # -- operators --------------------------------------------------------
    def members(self, attr: str) -> DataFrame:
        """Distinct non-NULL values of ``attr`` in its dimension, compared exactly."""
        dim = self.dimension(ATTRIBUTES[attr])
        return dim.select(F.col(attr)).where(F.col(attr).isNotNull()).distinct()

    def slice(self, lines: DataFrame | None = None, **members) -> DataFrame:
        """Cube lines restricted to the given members (``WHERE`` tuple)."""
        df = self.lines if lines is None else lines
        for attr, member in members.items():
            df = df.where(F.col(attr) == member)
        return df

    def aggregate(self, by: list[str], measures=("line_count",), **members) -> DataFrame:
        """Measures grouped by attributes over the (optionally sliced) cube lines."""
        if all(isinstance(m, str) and m in ("line_count", "reordered_lines", "order_count") for m in measures):
            return self.cells(by, measures, **members)
        return self.slice(None, **members).groupBy(*by).agg(*[measure(m) for m in measures])

    def by_members(self, attr: str, measures=("line_count",), **members) -> DataFrame:
        """One row per member of ``attr`` (empty members kept, measures NULL)."""
        cells = self.aggregate([attr], measures, **members)
        return self.members(attr).join(cells, attr, "left")

    def pivot(self, rows: str, column: str, measure_name: str = "line_count",
              column_values: list[str] | None = None, keep_empty: bool = True,
              **members) -> DataFrame:
        """Cross-tab: one row per member of ``rows``, one column per value of ``column``.

        Column values default to the members of ``column`` in the dimension.
        Empty cells are NULL. With ``keep_empty`` every member of ``rows`` has
        a row, also when no cube line falls in it.
        """
        if column_values is None:
            column_values = [r[0] for r in self.members(column).orderBy(column).collect()]
        base = self.aggregate([rows, column], [measure_name], **members)
        # An absent (row, column) combination comes out of the pivot as NULL.
        cells = (base.groupBy(rows).pivot(column, list(column_values))
                 .agg(F.sum(measure_name).cast("long")))
        if keep_empty:
            cells = self.members(rows).join(cells, rows, "left")
        return cells

    def ranked(self, attrs: list[str], measure_name: str = "line_count",
               **members) -> DataFrame:
        """Non-empty tuples of ``attrs`` with ``position`` by the measure descending.

        Ties are broken by the attributes ascending. Every attribute must be a
        non-NULL member.
        """
        cells = self.aggregate(attrs, [measure_name], **members)
        for a in attrs:
            cells = cells.where(F.col(a).isNotNull())
        order = Window.orderBy(F.desc(measure_name), *[F.asc(a) for a in attrs])
        return cells.withColumn("position", F.row_number().over(order).cast("long"))

    def top(self, attrs: list[str], n: int = 10, measure_name: str = "line_count",
            **members) -> DataFrame:
        """The first ``n`` non-empty tuples by the measure descending, ties by attrs."""
        cells = self.aggregate(attrs, [measure_name], **members)
        for a in attrs:
            cells = cells.where(F.col(a).isNotNull())
        return cells.orderBy(F.desc(measure_name), *[F.asc(a) for a in attrs]).limit(n)

    def drill(self, levels: list[str], measures=("line_count",)) -> DataFrame:
        """Subtotals down a hierarchy with a grand total (``ROLLUP``).

        ``level`` is the number of hierarchy columns grouped (0 for the grand
        total); columns below the level are NULL. Stored NULLs form their own
        groups and stay distinct from subtotal rows through ``level``.
        """
        level = reduce(lambda acc, a: acc + (1 - F.grouping(a)), levels[1:],
                       1 - F.grouping(levels[0])).cast("int")
        if not set(measures) <= {"line_count", "reordered_lines"}:
            # One order has lines in many groups: distinct counts do not add up.
            return (self.lines.rollup(*levels).agg(*[measure(m) for m in measures], level.alias("level"))
                    .select("level", *levels, *measures))
        finest = self.cells(levels, measures)
        return (finest.rollup(*levels)
                .agg(*[F.sum(m).cast("long").alias(m) for m in measures], level.alias("level"))
                .select("level", *levels, *measures))

    def summarize(self, attrs: list[str]) -> DataFrame:
        """Line and distinct-order counts for every subset of ``attrs`` (a CUBE).

        ``grouped`` names the subset's attributes, comma separated in the given
        order ('' for the grand total); attributes outside it are NULL.

        Distinct orders are never summed from finer groups. Customer and time
        attributes are fixed per order, so the lines are first reduced to one
        row per (order, attribute values): within any grouping that keeps the
        same line-level attributes, each such row is a different order and
        counting rows counts distinct orders. One reduction is made per subset
        of the line-level (product) attributes, instead of expanding every
        line once per grouping set with a distinct aggregate.
        """
        line_level = [a for a in attrs if ATTRIBUTES[a] == "dim_product"]
        order_level = [a for a in attrs if a not in line_level]
        names = [F.when(F.grouping(a) == 0, F.lit(a)) for a in attrs]
        parts = []
        # The star is joined once; coarser reductions add up the finest one.
        finest = self.lines.groupBy(*order_level, *line_level, "order_id").agg(
            F.count(F.lit(1)).alias("__lines")).checkpoint()
        for mask in range(1 << len(line_level)):
            kept = [a for i, a in enumerate(line_level) if mask >> i & 1]
            reduced = finest.groupBy(*order_level, *kept, "order_id").agg(
                F.sum("__lines").alias("__lines"))
            sets = [[a for a in attrs if a in kept or (a in order_level and sub >> order_level.index(a) & 1)]
                    for sub in range(1 << len(order_level))]
            grouped = reduced.groupingSets(sets, *order_level, *kept).agg(
                F.concat_ws(",", *[n for a, n in zip(attrs, names) if a in order_level + kept])
                .alias("grouped"),
                F.sum("__lines").cast("long").alias("line_count"),
                F.count(F.lit(1)).alias("order_count"))
            parts.append(grouped.select(
                "grouped", *[F.col(a) if a in order_level + kept else F.lit(None).cast("string").alias(a)
                             for a in attrs], "line_count", "order_count"))
        return reduce(lambda a, b: a.unionByName(b), parts)
