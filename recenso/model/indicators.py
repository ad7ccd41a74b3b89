"""The indicator tables: typed measures per sector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recenso.catalog import Source, Table, get_source_variables
from recenso.functions.arithmetic import safe_divide
from recenso.functions.parsing import parse_variable
from recenso.operators.grouping import (
    MULTIPLICITY_COLUMN,
    aggregate,
    deduplicate_and_flag_conflicts,
    union_all,
)
from recenso.operators.joins import left_join_tables, tiled_left_join


def sewer_share() -> str:
    """Return a SQL expression for the share of a sector's households that have a sewer connection."""
    return safe_divide("esgoto_rede_geral", "domicilios_pp_ocupados")


def illiteracy_rate(age_band: str = "15mais") -> str:
    """Return a SQL expression for a sector's illiteracy rate in the given age band."""
    return safe_divide(
        f"alf_{age_band}_nao_sabe_ler",
        f"double(alf_{age_band}_sabe_ler) + alf_{age_band}_nao_sabe_ler",
    )


def presence_flag(table: Table) -> str:
    """Return the name of the profile column that flags whether a sector has a row in the indicator table."""
    return table.name.replace("indicador_", "has_")


def parse_measures(staged: DataFrame, source: Source) -> DataFrame:
    """Parse a source's variables and rename them to their model column names, keeping every row."""
    return staged.selectExpr(
        "cd_setor", *map(parse_variable, get_source_variables(source))
    )


def build_indicator_rows(
    table: Table, staged: Sequence[DataFrame], may_repeat: bool = True
) -> DataFrame:
    """Join an indicator table's sources without deduplicating, so duplicate keys produce multiple rows.

    Here and in the functions below, `staged` holds one DataFrame for each of `table.sources`.
    """
    df, *optional_dfs = map(parse_measures, staged, table.sources)
    for optional_df in optional_dfs:
        df = (
            tiled_left_join(df, optional_df, "cd_setor")
            if may_repeat
            else df.join(optional_df, "cd_setor", "left")
        )
    return df


def count_indicator_rows(staged: Sequence[DataFrame]) -> DataFrame:
    """Count the rows per key that `build_indicator_rows` would produce, without running the join.

    Duplicates multiply across sources, so joining on a key that is hot in two of them would explode the row count.
    """
    keys = union_all(
        df.selectExpr("cd_setor", f"{i} AS source") for i, df in enumerate(staged)
    )
    factors = [
        "count_if(source = 0)",
        *(f"greatest(count_if(source = {i}), 1)" for i in range(1, len(staged))),
    ]
    return aggregate(
        keys, ["cd_setor"], **{MULTIPLICITY_COLUMN: " * ".join(factors)}
    ).filter(f"{MULTIPLICITY_COLUMN} > 0")


def deduplicate_indicator(table: Table, staged: Sequence[DataFrame]) -> DataFrame:
    """Return one row per key, deduplicating rows that are identical after parsing.

    If a key's rows conflict, none can be trusted: the presence flag is false and the measures are null.
    """
    flag = presence_flag(table)
    required_df, *optional_dfs = (
        deduplicate_and_flag_conflicts(
            parse_measures(df, source), "cd_setor", f"agreed_{source.table}"
        )
        for df, source in zip(staged, table.sources)
    )
    is_consistent = " AND ".join(
        f"coalesce(agreed_{source.table}, true)" for source in table.sources
    )
    return left_join_tables(required_df, optional_dfs, "cd_setor").selectExpr(
        "cd_setor",
        f"{is_consistent} AS {flag}",
        *(f"IF({is_consistent}, {name}, NULL) AS {name}" for name in table.values),
    )
