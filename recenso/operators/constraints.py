"""Queries that validate table constraints, which Parquet does not enforce."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from recenso.catalog import Table
from recenso.operators.grouping import (
    MULTIPLICITY_COLUMN,
    aggregate,
    row_multiplicity,
    union_all,
)
from recenso.operators.joins import join_lookup


class AuditResult(NamedTuple):
    """A table's row count and the number of rows that violate at least one constraint."""

    rows: int = 0
    violations: int = 0


def audit_tables(
    tables: Sequence[Table], load_table: Callable[[Table], DataFrame]
) -> dict[str, AuditResult]:
    """Validate the primary key, not-null, foreign key and check constraints of all tables in one action.

    `load_table` returns the DataFrame for a table or its parent. Every row with a duplicated key is a
    violation. Null foreign keys and checks that evaluate to null are not violations.
    """
    parents = dict.fromkeys(table.parent for table in tables if table.parent)
    table_dfs = {
        table: load_table(table) for table in dict.fromkeys([*tables, *parents])
    }
    checked_df = union_all(
        _check_row_constraints(table, table_dfs[table]) for table in tables
    )
    if parents:
        parent_keys = union_all(
            table_dfs[table].selectExpr(
                f"'{table.name}' AS parent", f"string({table.key}) AS pointer"
            )
            for table in parents
        )
        parent_lookup = parent_keys.distinct().selectExpr("*", "true AS has_parent")
        checked_df = join_lookup(
            checked_df, parent_lookup, ["parent", "pointer"], "left"
        ).selectExpr(
            "tabela",
            "key",
            "copies",
            "faulty OR (pointer IS NOT NULL AND has_parent IS NULL) AS faulty",
        )
    per_key = aggregate(
        checked_df,
        ["tabela", "key"],
        copies="sum(copies)",
        faulty="sum(IF(faulty, copies, 0))",
    )
    violations_expr = "sum(IF(copies > 1 OR key IS NULL, copies, faulty))"
    per_table = aggregate(
        per_key, ["tabela"], total="sum(copies)", violations=violations_expr
    )
    results = {
        row.tabela: AuditResult(row.total, row.violations)
        for row in per_table.collect()
    }
    return {table.name: results.get(table.name, AuditResult()) for table in tables}


def _check_row_constraints(table: Table, df: DataFrame) -> DataFrame:
    """Check row-level constraints and project to a common schema, so all tables share one join and aggregation.

    A row is `faulty` if it violates the check constraint or a not-null constraint.
    """
    violation_exprs = [
        f"NOT ({table.check})",
        *(f"{column} IS NULL" for column in table.mandatory),
    ]
    parent, foreign_key = (
        (f"'{table.parent.name}'", table.parent.key)
        if table.parent
        else ("NULL", "NULL")
    )
    return df.selectExpr(
        f"'{table.name}' AS tabela",
        f"string({table.key}) AS key",
        f"string({parent}) AS parent",
        f"string({foreign_key}) AS pointer",
        f"{row_multiplicity(df)} AS copies",
        f"{' OR '.join(violation_exprs)} AS faulty",
    )


def find_rule_violations(
    df: DataFrame,
    columns: Sequence[str],
    rules: Mapping[str, str],
    rule_col: str = "rule",
) -> DataFrame:
    """Return `columns` and the rule name for each rule a row violates. Predicates that evaluate to null pass."""
    rule_exprs = ", ".join(
        f"IF(NOT ({predicate}), '{rule}', NULL)" for rule, predicate in rules.items()
    )
    return df.selectExpr(
        *columns, f"explode(array({rule_exprs})) AS {rule_col}"
    ).filter(f"{rule_col} IS NOT NULL")
