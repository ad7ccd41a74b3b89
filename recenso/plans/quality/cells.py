"""Unpivot source files to long format, and audit parse failures and suppressed cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import (
    DATA_DICTIONARY,
    SUM_CONSTRAINTS,
    TERRITORY,
    SUPPRESSED_MARKER,
    Source,
    Variable,
    get_source_variables,
)
from recenso.functions.parsing import PARSERS, parse_variable
from recenso.functions.text import quote_identifier, is_non_empty, quote_literal
from recenso.operators.grouping import aggregate, union_all
from recenso.session import summary_frame
from recenso.sources.tables import read_source

AREA = Variable(TERRITORY, "area_km2", "area_km2", "double")


def _read_source_cells(
    spark: SparkSession, staging_dir: str, dictionary: Sequence[Variable]
) -> DataFrame:
    """Return one row per source row and variable, with the raw string in `cell` and the parsed value in `valor`."""
    variable_groups: dict[tuple[Source, str], list[Variable]] = {}
    for variable in dictionary:
        variable_groups.setdefault((variable.source, variable.type), []).append(
            variable
        )
    cell_dfs = []
    for (source, data_type), variables in variable_groups.items():
        struct_exprs = [
            f"struct({quote_literal(variable.code.lower())}, {quote_literal(variable.name)}, {quote_identifier(variable.code)} AS cell)"
            for variable in variables
        ]
        cell_dfs.append(
            read_source(
                spark, staging_dir, source, [variable.code for variable in variables]
            )
            .selectExpr(
                "cd_setor",
                f"inline(array({', '.join(struct_exprs)})) AS (variavel, campo, cell)",
            )
            .selectExpr(
                "*",
                f"{quote_literal(source.table)} AS tabela",
                f"double({PARSERS[data_type]('cell')}) AS valor",
            )
        )
    return union_all(cell_dfs)


def dictionary_projection(
    spark: SparkSession,
    staging_dir: str,
    dictionary: Sequence[Variable] = DATA_DICTIONARY,
) -> DataFrame:
    """Unpivot the indicator files to long format without a shuffle, dropping missing keys and null parsed values."""
    cells = _read_source_cells(spark, staging_dir, dictionary).filter(
        f"{is_non_empty('cd_setor')} AND valor IS NOT NULL"
    )
    return cells.selectExpr("cd_setor", "variavel", "campo", "valor")


def parse_failure_audit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count blank, suppressed, unparseable and parsed cells per variable, with the min and max parsed values.

    A load converts the first three categories to null, so use this audit to detect source format changes.
    """
    variables = (AREA, *DATA_DICTIONARY)
    key = ["tabela", "variavel"]
    category_conditions = {
        "blank_cells": "cell IS NULL OR cell = ''",
        "withheld_cells": f"cell = '{SUPPRESSED_MARKER}'",
        "unreadable_cells": f"valor IS NULL AND cell NOT IN ('', '{SUPPRESSED_MARKER}')",
        "parsed_cells": "valor IS NOT NULL",
    }
    stats_df = aggregate(
        _read_source_cells(spark, staging_dir, variables),
        key,
        **{
            name: f"count_if({condition})"
            for name, condition in category_conditions.items()
        },
        min_value="min(valor)",
        max_value="max(valor)",
    )
    # Left join from the full variable list so that variables of empty tables are still reported.
    expected_keys = [(variable.source.table, variable.code) for variable in variables]
    expected_df = summary_frame(spark, expected_keys, "tabela string, variavel string")
    count_exprs = [f"coalesce({name}, 0) AS {name}" for name in category_conditions]
    return expected_df.join(stats_df, key, "left").selectExpr(
        *key, *count_exprs, "min_value", "max_value"
    )


def withheld_cell_exposure(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count the suppressed cells that can be derived from the rest of their row, per population and literacy variable.

    A cell is exposed if it is the only unknown in a sum constraint, either initially or after other
    cells have been derived. The derived values are not returned.
    """
    cell_dfs = []
    for source, constraints in SUM_CONSTRAINTS.items():
        variables = get_source_variables(source)
        variable_bits = {
            variable.name: 1 << index for index, variable in enumerate(variables)
        }
        df = (
            read_source(spark, staging_dir, source)
            .filter(
                f"'{SUPPRESSED_MARKER}' IN ({', '.join(variable.code for variable in variables)})"
            )
            .selectExpr("*", *map(parse_variable, variables))
            .selectExpr(
                "*",
                f"{' + '.join(f'IF(isnull({name}), {bit}, 0)' for name, bit in variable_bits.items())} AS unknown",
            )
        )
        # Each constraint resolves at most one cell, so N passes over N constraints are enough to reach a fixed point.
        constraint_masks = [
            sum(map(variable_bits.get, measures)) for measures in constraints.values()
        ] * len(constraints)
        merge_expr = "(cells, identity) -> IF(bit_count(cells & identity) = 1, cells & ~identity, cells)"
        df = df.selectExpr(
            "*",
            f"aggregate(array({', '.join(map(str, constraint_masks))}), unknown, {merge_expr}) AS hidden",
        )
        struct_exprs = [
            f"struct('{v.code}', {v.code} = '{SUPPRESSED_MARKER}', hidden & {variable_bits[v.name]} = 0)"
            for v in variables
        ]
        inline_expr = (
            f"inline(array({', '.join(struct_exprs)})) AS (variavel, withheld, exposed)"
        )
        cell_dfs.append(df.selectExpr(f"'{source.table}' AS tabela", inline_expr))
    suppressed_df = union_all(cell_dfs).filter("withheld")
    return aggregate(
        suppressed_df,
        ["tabela", "variavel"],
        withheld_cells="count(*)",
        exposed_cells="count_if(exposed)",
    )
