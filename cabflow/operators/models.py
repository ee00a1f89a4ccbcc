"""Statistical building blocks expressed as aggregates: least squares and robust scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.operators.joins import sized_broadcast
from cabflow.session import materialize


def grouped_least_squares(df: DataFrame, group: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group, the line ``y = intercept + slope * x`` minimising squared error.

    One aggregate over centred moments, so rows are combined before the shuffle
    and never joined. Groups whose ``x`` takes a single value get no row.
    ``r2`` is the explained share of the variance (1 when every ``y`` is equal).
    """
    lines = df.groupBy(*group).agg(F.regr_count(y, x).alias("rows"), F.regr_intercept(y, x).alias("intercept"),
                                   F.regr_slope(y, x).alias("slope"), F.regr_r2(y, x).alias("r2"))
    return lines.where(F.col("slope").isNotNull())


def signed_log(c: Column) -> Column:
    """``sign(x) * log(1 + |x|)``: compresses money, distance and duration scales."""
    return F.signum(c) * F.log1p(F.abs(c))


def robust_scores(df: DataFrame, group: Sequence[str], measures: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Robust z-score of each measure against its group: ``|x - median| / (1.4826 * MAD)``.

    Where over half of a group shares one value, the median deviation is 0 and
    the mean one, times 1.2533, takes its place; both scale to a normal spread.

    Medians and median absolute deviations come from percentile sketches, so
    each pass keeps fixed-size state per group. The per-group statistics are
    stored and counted before they join back: up to a bound they are broadcast, so ``df`` isn't shuffled.
    """
    group = list(group)
    meds = df.groupBy(*group).agg(*[F.percentile_approx(m, 0.5, accuracy).alias(f"_med_{m}") for m in measures])
    d = df.join(sized_broadcast(materialize(meds, "group_medians")), on=group)
    mads = d.groupBy(*group).agg(*[F.percentile_approx(F.abs(F.col(m) - F.col(f"_med_{m}")), 0.5, accuracy)
                                   .alias(f"_mad_{m}") for m in measures],
                                 *[F.avg(F.abs(F.col(m) - F.col(f"_med_{m}"))).alias(f"_aad_{m}") for m in measures])
    out = d.join(sized_broadcast(materialize(mads, "group_deviations")), on=group)
    for m in measures:
        scale = F.when(F.col(f"_mad_{m}") > 0, 1.4826 * F.col(f"_mad_{m}")).otherwise(1.2533 * F.col(f"_aad_{m}"))
        out = out.withColumn(f"z_{m}", F.when(scale > 0, F.abs(F.col(m) - F.col(f"_med_{m}")) / scale)
                             .when(F.col(m) == F.col(f"_med_{m}"), F.lit(0.0)))
    return out.drop(*[f"_med_{m}" for m in measures], *[f"_{k}_{m}" for k in ("mad", "aad") for m in measures])
