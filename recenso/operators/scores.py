"""Z-scores and composite indices built from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from recenso.functions.arithmetic import safe_divide, spread
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup, with_totals
from recenso.session import materialize


def standardise(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `z_<column>`: the z-score within the group, using the sample standard deviation.

    Nulls are ignored, and the score is null unless the group has at least two distinct values. Without
    `keys`, all rows form one group. The statistics come from an aggregation, so no task holds a whole group.
    """
    df = materialize(df)
    group_stats = aggregate(
        df,
        keys,
        **{f"_mean_{name}": f"avg({name})" for name in columns},
        **{f"_spread_{name}": spread(name) for name in columns},
    )
    df_with_stats = (
        join_lookup(df, group_stats, keys, "left")
        if keys
        else with_totals(df, group_stats)
    )
    # The score is also null when the values are so large that their sum overflows.
    score_exprs = [
        f"nanvl({safe_divide(f'{name} - _mean_{name}', f'_spread_{name}')}, NULL) AS z_{name}"
        for name in columns
    ]
    return df_with_stats.selectExpr(*df.columns, *score_exprs)


def composite_score(
    df: DataFrame, signs: Mapping[str, int], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of the columns' z-scores, each multiplied by its sign. The result is null if any z-score is null."""
    sum_expr = " + ".join(f"{sign} * z_{column}" for column, sign in signs.items())
    return standardise(df, list(signs), keys).selectExpr(
        *df.columns, f"{sum_expr} AS {output_col}"
    )
