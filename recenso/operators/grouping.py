"""Grouping and deduplication, implemented as aggregations so duplicates are combined before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenso.functions.text import hash_columns
from recenso.session import summary_frame

MULTIPLICITY_COLUMN = "_copies"
ROW_COUNTS_SCHEMA = "tabela string, registros bigint"


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute each named SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def min_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's minimum non-null value per key. The values may come from different rows."""
    return aggregate(rows, keys, **{name: f"min({name})" for name in columns})


def deduplicate_and_flag_conflicts(
    rows: DataFrame, key: str, flag_col: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by key. `flag_col` is true if the key's rows are identical; otherwise its values are null.

    Rows are compared by a 64-bit hash, which misses one conflict in 2**64. In exchange, the shuffle
    includes only the columns used downstream or, for a streaming query, those listed in `keep`.
    """
    value_cols = [column for column in rows.columns if column != key]
    is_consistent = "min(_version) = max(_version)"
    value_aggs = {
        name: f"IF({is_consistent}, min({name}), NULL)" for name in keep or value_cols
    }
    return aggregate(
        rows.selectExpr("*", f"{hash_columns(*value_cols)} AS _version"),
        [key],
        **{flag_col: is_consistent},
        **value_aggs,
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Supports streaming DataFrames."""
    value_cols = [column for column in rows.columns if column not in (*keys, *order_by)]
    latest_df = aggregate(
        rows, keys, _winner=f"max(struct({', '.join([*order_by, *value_cols])}))"
    )
    return latest_df.selectExpr(*keys, "_winner.*")


def row_multiplicity(rows: DataFrame) -> str:
    """Return SQL for the number of records each row represents: `MULTIPLICITY_COLUMN` if pre-aggregated, else 1."""
    return MULTIPLICITY_COLUMN if MULTIPLICITY_COLUMN in rows.columns else "1L"


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (tabela, registros) row counts for all tables, computed in a single stage. Empty tables count as 0."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = summary_frame(
        spark, [(name, 0) for name in tables], ROW_COUNTS_SCHEMA
    )
    tagged_dfs = [
        rows.selectExpr(f"'{name}' AS tabela", f"{row_multiplicity(rows)} AS registros")
        for name, rows in tables.items()
    ]
    return aggregate(
        union_all([zero_counts, *tagged_dfs]), ["tabela"], registros="sum(registros)"
    )
