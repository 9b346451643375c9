"""Exact and approximate order statistics, and group summaries.

Exact quantiles are computed from a value histogram: rows are first
pre-aggregated to (group, value, count) with map-side combining, so a hot
group shuffles only its distinct values.  Running counts over the sorted values
then find the order statistics.  They are taken within ranges of values and
shifted by the totals of the ranges before, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def running_totals(table: DataFrame, keys: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """``table`` with ``<sum>_upto`` and ``<sum>_all`` for every column of ``sums``.

    Those are the totals over the group's rows with a value up to the row's own,
    and over the whole group.  ``table`` has one row per group and value.
    """
    ranged = materialize(table.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()))
    group = [F.col(f"_key{i}") for i in range(len(keys))] or [F.lit(0)]
    totals = ranged.groupBy(F.col("_range").alias("_at"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
        *[F.sum(s).alias(f"_{s}_sum") for s in sums])
    earlier = Window.partitionBy(*group).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("*", *[F.coalesce(F.sum(f"_{s}_sum").over(earlier), F.lit(0)).alias(f"_{s}_before") for s in sums],
                           *[F.sum(f"_{s}_sum").over(Window.partitionBy(*group)).alias(f"{s}_all") for s in sums])
    same = F.col("_range") == F.col("_at")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    within = Window.partitionBy("_range", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(shifts, same).select(
        *table.columns, *[(F.sum(s).over(within) + F.col(f"_{s}_before")).alias(f"{s}_upto") for s in sums],
        *[f"{s}_all" for s in sums])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Per group of ``keys``: exact quantiles of ``value`` (nulls ignored).

    The q-quantile is interpolated linearly between the order statistics at
    positions floor(q (n - 1)) and ceil(q (n - 1)) (0-based), so the median of
    an even count is the midpoint of the two middle values.  Groups with no
    non-null value are absent.  Also returns ``n``, the non-null count.
    """
    names = list(names or [f"q{int(round(p * 100)):02d}" for p in probs])
    keys = list(keys)
    hist = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
            .groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    hist = running_totals(hist, keys, "_v", ["_c"]).withColumnsRenamed({"_c_upto": "_cum", "_c_all": "_n"})
    aggs: list[Column] = [F.first("_n").alias("n")]
    for p, name in zip(probs, names):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("_cum") > lo, F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > hi, F.col("_v"))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_f"))
    out = hist.groupBy(*keys).agg(*aggs) if keys else hist.agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("n")]
    for name in names:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append(F.when(f == 0, lo).otherwise((F.lit(1.0) - f) * lo + f * hi).alias(name))
    return out.select(*cols)


def exact_median(df: DataFrame, value: str, keys: Sequence[str] = (), name: str = "median") -> DataFrame:
    return exact_quantiles(df, value, [0.5], keys, [name])


def global_median(df: DataFrame, value: str) -> Column:
    """Lazy scalar: the exact median of a column over the whole frame."""
    return exact_median(df, value).select("median").scalar()


def describe(df: DataFrame, value: str) -> DataFrame:
    """One row: n, mean, sample std, min, exact p25/p50/p75, max of ``value``."""
    base = df.where(F.col(value).isNotNull())
    moments = base.agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                       F.stddev_samp(value).alias("std"), F.min(value).alias("min"), F.max(value).alias("max"))
    qs = exact_quantiles(base, value, [0.25, 0.5, 0.75], names=["p25", "p50", "p75"])
    return moments.select(
        F.col("n"), F.col("mean"),
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), F.col("min"),
        qs.select("p25").scalar().alias("p25"), qs.select("p50").scalar().alias("p50"),
        qs.select("p75").scalar().alias("p75"), F.col("max"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count and approximate quantiles from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per group and partition, so
    memory does not grow with the group; the rank error is at most
    n / accuracy.
    """
    pa = F.percentile_approx(value, list(probs), accuracy)
    out = (df.where(F.col(value).isNotNull()).groupBy(*keys)
           .agg(F.count(value).alias("n"), pa.alias("_q")))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
