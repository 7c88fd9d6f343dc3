"""Approximate aggregates: distinct counts (HyperLogLog++), quantiles
(Greenwald-Khanna summaries via ``percentile_approx``) and heavy hitters.

All are single aggregation passes with map-side partial sketches, so only
small per-partition summaries cross the network.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summaries: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, by: list[str], col: str, name: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``col`` per group, as a double."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def approx_quantiles(values: DataFrame, col: str, quantiles: list[float],
                     out: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile: ``quantile`` and an approximate value of ``col``."""
    summary = values.agg(F.percentile_approx(col, list(quantiles), accuracy).alias("__v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(F.posexplode("__v").alias("__i", out), qs.alias("__q")).select(
        F.element_at("__q", F.col("__i") + 1).alias("quantile"), F.col(out).cast("int").alias(out))


def heavy_hitters(df: DataFrame, key: str, min_share: float, total: int,
                  name: str = "line_count_estimate") -> DataFrame:
    """Keys holding at least ``min_share`` of ``total`` rows, with their counts.

    Counts are combined map-side per partition, so the shuffle carries at most
    one partial count per key and partition; the floor is applied to the
    final counts, which makes the list exact.
    """
    share = Fraction(str(min_share))
    floor = -(-share.numerator * total // share.denominator)
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") >= floor)
            .select(key, F.col("__n").cast("double").alias(name)))
