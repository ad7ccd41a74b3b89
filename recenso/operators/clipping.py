"""Iterative sigma clipping per group."""

from pyspark.sql import DataFrame

from recenso.functions.arithmetic import number
from recenso.operators.grouping import aggregate, latest_per_key, union_all
from recenso.operators.joins import join_lookup, fits_broadcast
from recenso.session import materialize

# Above this magnitude, or below its inverse, squared deviations would overflow or underflow a double.
_EXTREME_MAGNITUDE = 1e140
# A power of two, so that scaling by it is exact.
_RESCALE_FACTOR = 2.0**600


def _overflow_safe_aggregate(statistic: str) -> str:
    """Return SQL that computes `avg` or `stddev_samp` of the values without overflow or underflow."""
    scale = number(_RESCALE_FACTOR)
    return f"""CASE
        WHEN max(abs(value)) > {number(_EXTREME_MAGNITUDE)} THEN {statistic}(value / {scale}) * {scale}
        WHEN max(abs(value)) < {number(1 / _EXTREME_MAGNITUDE)} THEN {statistic}(value * {scale}) / {scale}
        ELSE {statistic}(value) END"""


def sigma_clip(
    df: DataFrame, key: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Iteratively drop values more than `num_stddevs` sample standard deviations from the mean, until convergence.

    Returns one row per key with the non-null count (`total`), the retained count (`kept`), the number of
    `passes` that dropped values, and the `mean` and `stddev` of the retained values. A group's retained values
    always form an interval, so each pass is one aggregation over the unconverged groups, whatever their size.
    """
    if num_stddevs < 1:
        raise ValueError("Clipping at less than one deviation could drop every value")
    values = materialize(
        df.selectExpr(key, f"double({value_col}) AS value").filter("value IS NOT NULL")
    )

    def compute_stats(retained_df: DataFrame) -> DataFrame:
        moments = {
            "mean": _overflow_safe_aggregate("avg"),
            "stddev": _overflow_safe_aggregate("stddev_samp"),
        }
        counts = {
            "total": "coalesce(max(total), count(*))",
            "kept": "count(*)",
            "passes": "max(passes)",
        }
        return materialize(
            aggregate(
                retained_df,
                [key],
                **counts,
                **moments,
                smallest="min(value)",
                largest="max(value)",
            )
        )

    def get_next_bounds(stats: DataFrame) -> DataFrame:
        """Return bounds for unconverged groups, clamped to the retained range so dropped values stay excluded."""
        low = f"mean - {number(num_stddevs)} * stddev"
        high = f"mean + {number(num_stddevs)} * stddev"
        return stats.filter(
            f"smallest < largest AND (smallest < {low} OR {high} < largest)"
        ).selectExpr(
            key,
            "total",
            "passes + 1 AS passes",
            f"greatest(smallest, {low}) AS low",
            f"least(largest, {high}) AS high",
        )

    pass_stats = [
        compute_stats(values.selectExpr("*", "bigint(NULL) AS total", "0 AS passes"))
    ]
    # The set of unconverged groups only shrinks, so one size check covers every pass.
    join_hint = (
        "broadcast" if fits_broadcast(get_next_bounds(pass_stats[0])) else "merge"
    )
    while not (bounds := get_next_bounds(pass_stats[-1])).isEmpty():
        pass_stats.append(
            compute_stats(
                join_lookup(values, bounds.hint(join_hint), [key]).filter(
                    "value BETWEEN low AND high"
                )
            )
        )
    return latest_per_key(union_all(pass_stats), [key], ["passes"]).select(
        key, "total", "kept", "passes", "mean", "stddev"
    )
