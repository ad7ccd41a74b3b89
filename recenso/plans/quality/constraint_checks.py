"""Validate model constraints for the whole country to catch violations before a load runs."""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import (
    DWELLINGS,
    SUM_CONSTRAINTS,
    INDICATORS,
    MUNICIPALITY,
    NEIGHBOURHOOD,
    SECTOR,
    SERVICES,
    SOURCES,
    TERRITORY,
    Source,
)
from recenso.functions.arithmetic import cast_to_decimal
from recenso.functions.parsing import parse_decimal
from recenso.functions.text import is_non_empty
from recenso.model.census import Census
from recenso.model.indicators import count_indicator_rows, parse_measures
from recenso.model.territory import build_sector_listings
from recenso.operators.constraints import find_rule_violations
from recenso.operators.grouping import MULTIPLICITY_COLUMN, aggregate, union_all
from recenso.operators.joins import join_lookup
from recenso.sources.tables import read_source


def check_primary_key(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the primary keys that would be duplicated in each municipality's model, with their row counts.

    Municipalities and sub-districts are grouped by key, so they are always unique. Neighbourhood
    IDs can collide if their two component codes contain the pipe delimiter.
    """
    census = Census(spark, staging_dir)
    neighbourhood_counts = aggregate(
        census.territory,
        ["cd_municipio", "id_bairro"],
        registros="count(DISTINCT cd_bairro)",
    ).selectExpr(
        "cd_municipio",
        f"'{NEIGHBOURHOOD.name}' AS tabela",
        "id_bairro AS key_value",
        "registros",
    )

    location_counts = aggregate(
        census.territory.filter(is_non_empty("cd_setor")),
        ["cd_setor", "cd_municipio"],
        places="count(DISTINCT id_bairro)",
    )
    duplicates = union_all(
        count_indicator_rows(list(map(census.staged, table.sources)))
        .filter(f"{MULTIPLICITY_COLUMN} > 1")
        .selectExpr(
            "cd_setor",
            f"named_struct('tabela', '{table.name}', 'registros', {MULTIPLICITY_COLUMN}) AS repeat",
        )
        for table in INDICATORS
    )
    # The collected list is bounded: at most one entry for each of the four indicator tables.
    duplicates_per_sector = aggregate(
        duplicates, ["cd_setor"], repeats="collect_list(repeat)"
    )
    sector_struct = f"named_struct('tabela', '{SECTOR.name}', 'registros', places)"
    sector_counts = join_lookup(
        location_counts, duplicates_per_sector, ["cd_setor"], "left"
    ).selectExpr(
        "cd_municipio",
        "cd_setor AS key_value",
        f"inline(coalesce(array_append(repeats, {sector_struct}), array({sector_struct})))",
    )
    return neighbourhood_counts.unionByName(sector_counts).filter("registros > 1")


def check_not_null(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the required columns that are null in all of a municipality's territory rows.

    Only the municipality table is checked, because the model's other required columns have defaults.
    """
    count_exprs = {column: f"count({column})" for column in MUNICIPALITY.mandatory}
    counts_df = aggregate(
        Census(spark, staging_dir).territory,
        ["cd_municipio"],
        source_rows="count(*)",
        **count_exprs,
    )
    violations = find_rule_violations(
        counts_df,
        ["cd_municipio", "source_rows"],
        {name: f"{name} > 0" for name in count_exprs},
        "coluna",
    )
    return violations.selectExpr("cd_municipio", "coluna", "source_rows")


def load_readiness(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report whether each municipality's model would load, with the number of blocking violations per check."""
    territory = Census(spark, staging_dir).territory
    violations_by_check = {
        "repeated_keys": check_primary_key(spark, staging_dir),
        "unfilled_columns": check_not_null(spark, staging_dir),
        "negative_areas": build_sector_listings(territory).filter(
            f"NOT ({SECTOR.check})"
        ),
    }
    violation_dfs = [
        df.selectExpr("cd_municipio", f"'{check}' AS fault")
        for check, df in violations_by_check.items()
    ]
    return aggregate(
        union_all(
            [*violation_dfs, territory.selectExpr("cd_municipio", "NULL AS fault")]
        ),
        ["cd_municipio"],
        ready="count(fault) = 0",
        **{check: f"count_if(fault = '{check}')" for check in violations_by_check},
    )


def _count_rows_per_key(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count rows per sector key across all sources, with one count column per staging table."""
    keys_df = union_all(
        read_source(spark, staging_dir, source, codes=())
        .filter(
            is_non_empty("cd_setor") if source == TERRITORY else "cd_setor IS NOT NULL"
        )
        .selectExpr("cd_setor", f"{index} AS source")
        for index, source in enumerate(SOURCES)
    )
    count_exprs = {
        source.table: f"count_if(source = {index})"
        for index, source in enumerate(SOURCES)
    }
    return aggregate(keys_df, ["cd_setor"], **count_exprs)


def _find_orphans(key_counts: DataFrame) -> DataFrame:
    unmatched_df = key_counts.filter(f"{TERRITORY.table} = 0").drop(TERRITORY.table)
    orphans = unmatched_df.unpivot("cd_setor", None, "tabela", "registros").filter(
        "registros > 0"
    )
    return orphans.selectExpr("tabela", "cd_setor", "registros")


def check_foreign_key(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return indicator keys that have no match in the territory table. A load silently drops their rows.

    A single aggregation over the keys of all seven files replaces six anti joins.
    """
    return _find_orphans(_count_rows_per_key(spark, staging_dir))


def sector_key_repairs(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find orphan keys that match a sector after stripping whitespace, a letter suffix or a spreadsheet's trailing '.0'.

    `fills_gap` is true if the file has no row with the repaired key, so the repair would not duplicate an existing key.
    """
    key_counts = _count_rows_per_key(spark, staging_dir)
    repaired_key_expr = (
        r"regexp_extract(cd_setor, r'\A\s*+(\d++)(?:[A-Za-z]++|[.,]0++)?+\s*+\z')"
    )
    count_entries_sql = ", ".join(
        f"'{source.table}', {source.table}" for source in SOURCES
    )
    known_sectors = key_counts.filter(f"{TERRITORY.table} > 0").selectExpr(
        "cd_setor AS repaired_key", f"map({count_entries_sql}) AS rows_in"
    )
    repaired_df = join_lookup(
        _find_orphans(key_counts).selectExpr(
            "*", f"{repaired_key_expr} AS repaired_key"
        ),
        known_sectors,
        ["repaired_key"],
    )
    return repaired_df.selectExpr(
        "tabela",
        "cd_setor",
        "repaired_key",
        "registros",
        "rows_in[tabela] = 0 AS fills_gap",
    )


def _sum_equals_total(total: str, *components: str) -> str:
    return f"{' + '.join(map(cast_to_decimal, components))} = {total}"


def check_row_predicate(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count violations per sector and rule: negative areas, subtotal mismatches and more sewer connections than households.

    A rule passes if any of its operands is null.
    """
    census = Census(spark, staging_dir)

    def read_measures(source: Source) -> DataFrame:
        return parse_measures(census.staged(source), source)

    households = aggregate(
        read_measures(DWELLINGS), ["cd_setor"], households="max(domicilios_pp_ocupados)"
    )
    checks = [
        (census.staged(TERRITORY), {"area": f"{parse_decimal('area_km2')} >= 0"}),
        (
            join_lookup(read_measures(SERVICES), households, ["cd_setor"]),
            {"sewer_households": "esgoto_rede_geral <= households"},
        ),
    ]
    for source, constraints in SUM_CONSTRAINTS.items():
        checks.append(
            (
                read_measures(source),
                {
                    rule: _sum_equals_total(*measures)
                    for rule, measures in constraints.items()
                },
            )
        )
    violations = union_all(
        find_rule_violations(df, ["cd_setor"], rules) for df, rules in checks
    )
    return aggregate(violations, ["cd_setor", "rule"], registros="count(*)")
