"""Running sums, ranks, exact medians and top rows per group, for groups of any size.

Window functions and Spark's exact `percentile` process a whole group in one task. These operators
range-partition the rows evenly instead, and combine only the per-partition totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenso.operators.grouping import aggregate
from recenso.session import materialize

# Maximum group size for which the median is computed by sorting in a single task.
SMALL_GROUP_ROWS = 100_000


def sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Parse sort keys written as 'column' or 'column DESC'. Nulls sort last in both directions."""
    return [
        F.desc_nulls_last(key[:-5]) if key.endswith(" DESC") else F.asc_nulls_last(key)
        for key in order_by
    ]


def _order_by(order_by: Sequence[str]) -> str:
    return "ORDER BY " + ", ".join(f"{key} NULLS LAST" for key in order_by)


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    look_ahead: bool = False,
) -> DataFrame:
    """Add `<column>_before` and `<column>_total` for each of `sum_cols`, which must be non-null.

    These are the exclusive running sum and the group total. `order_by` must be unique within a group, so
    ties have to be aggregated beforehand. With `look_ahead`, `<column>_next` holds the next
    row's value of the first sort column, which must be ascending and non-null.
    """
    partitioned_df = df.repartitionByRange(*sort_columns([*keys, *order_by]))
    group_expr = f"struct({', '.join(keys) or 0}) AS _group"
    # Range boundaries come from a sample, so materialize them before two branches depend on them.
    partitioned_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
    ).selectExpr("*", group_expr)

    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    group_window = "PARTITION BY _group ORDER BY _slice"
    local_window = f"PARTITION BY _slice, _group {_order_by(order_by)}"

    partition_aggs = {name: f"sum({name})" for name in sum_cols}
    cross_partition_exprs, output_exprs = [], []
    for name in sum_cols:
        cross_partition_exprs += [
            f"sum({name}) OVER ({group_window} {preceding_frame}) AS _{name}_before",
            f"sum({name}) OVER ({group_window} {full_frame}) AS _{name}_total",
        ]
        output_exprs += [
            f"coalesce(_{name}_before, 0) + coalesce(sum({name}) OVER ({local_window} {preceding_frame}), 0) AS {name}_before",
            f"coalesce(_{name}_total, sum({name}) OVER ({local_window} {full_frame})) AS {name}_total",
        ]
    if look_ahead:
        partition_aggs["_first"] = f"min({order_by[0]})"
        cross_partition_exprs.append(f"lead(_first) OVER ({group_window}) AS _next")
        output_exprs.append(
            f"coalesce(lead({order_by[0]}) OVER ({local_window}), _next) AS {order_by[0]}_next"
        )

    # Each partition boundary splits at most one group, so this has at most two rows per partition.
    split_groups = (
        aggregate(partitioned_df, ["_slice", "_group"], **partition_aggs)
        .selectExpr(
            "_slice",
            "_group",
            *cross_partition_exprs,
            f"count(*) OVER ({group_window} {full_frame}) AS _slices",
        )
        .filter("_slices > 1")
    )
    return partitioned_df.join(
        F.broadcast(split_groups), ["_slice", "_group"], "left"
    ).selectExpr(*df.columns, *output_exprs)


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return the 1-based `first_rank` and `last_rank` of each distinct value within its group."""
    counts = aggregate(df, [*keys, value_col], n="count(*)")
    ranked = running_sums(
        counts, keys, [f"{value_col} DESC" if descending else value_col], ["n"]
    )
    return ranked.selectExpr(
        *keys, value_col, "n_before + 1 AS first_rank", "n_before + n AS last_rank"
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    output_col: str,
    sum_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each group's median of `value_expr`, ignoring nulls and averaging the middle two for an even count.

    `sum_exprs` maps output names to non-null expressions summed over the same rows in the same pass. Each task
    collects its values for a group into one array, and only groups too large for one task are range-partitioned.
    """
    sum_exprs = {name: f"sum({sql})" for name, sql in (sum_exprs or {}).items()}
    values = df.selectExpr("*", f"{value_expr} AS _value").filter("_value IS NOT NULL")
    values = values.selectExpr("*", "spark_partition_id() AS _pack")
    partials = materialize(
        aggregate(values, [*keys, "_pack"], _values="collect_list(_value)", **sum_exprs)
    )
    partials = partials.selectExpr("*", f"struct({', '.join(keys) or 0}) AS _group")
    group_sizes = aggregate(partials, ["_group"], n="sum(size(_values))")
    large_groups = F.broadcast(
        materialize(group_sizes.filter(f"n > {SMALL_GROUP_ROWS}"))
    )
    if not large_groups.count():
        return _sorted_median(partials, keys, output_col, list(sum_exprs))
    small_medians = _sorted_median(
        partials.join(large_groups, "_group", "left_anti"),
        keys,
        output_col,
        list(sum_exprs),
    )
    medians = small_medians.union(
        _sliced_median(
            partials.join(large_groups, "_group", "left_semi"),
            keys,
            output_col,
            list(sum_exprs),
        )
    )
    # Without keys, the empty side of the union is a global aggregate and still produces a null row.
    return medians.filter(F.col(output_col).isNotNull())


def _sorted_median(
    partials: DataFrame, keys: Sequence[str], output_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    totals = {name: f"sum({name})" for name in sum_cols}
    groups = aggregate(
        partials, keys, _values="sort_array(flatten(collect_list(_values)))", **totals
    )
    median_expr = "get(_values, int((size(_values) - 1) / 2)) / 2 + get(_values, int(size(_values) / 2)) / 2"
    return groups.selectExpr(*keys, f"{median_expr} AS `{output_col}`", *sum_cols)


def _sliced_median(
    partials: DataFrame, keys: Sequence[str], output_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    values = partials.selectExpr(
        *keys, *sum_cols, "posexplode(_values) AS (_place, _value)"
    )
    deduplicated_sums = {name: f"sum(IF(_place = 0, {name}, 0))" for name in sum_cols}
    value_counts = aggregate(
        values, [*keys, "_value"], n="count(*)", **deduplicated_sums
    )
    middle_values = running_sums(
        value_counts, keys, ["_value"], ["n", *sum_cols]
    ).filter("n_total BETWEEN 2 * n_before AND 2 * (n_before + n)")
    totals = {name: f"max({name}_total)" for name in sum_cols}
    return aggregate(
        middle_values,
        keys,
        **{output_col: "min(_value) / 2 + max(_value) / 2"},
        **totals,
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's first `limit` rows with a 1-based `ranking`. `order_by` must be unique within a group.

    Up to a threshold, Spark applies the limit in every map task, so a skewed group shuffles only a few
    rows per task. For larger limits, rows are ranked using range partitioning.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window_spec = f"PARTITION BY {', '.join(keys)} {_order_by(order_by)}"
        ranked = df.selectExpr("*", f"row_number() OVER ({window_spec}) AS ranking")
    else:
        running_counts = running_sums(
            df.selectExpr("*", "1L AS place"), keys, order_by, ["place"]
        )
        ranked = running_counts.selectExpr(
            *df.columns, "try_cast(place_before + 1 AS int) AS ranking"
        )
    return ranked.filter(f"ranking <= {limit}")
