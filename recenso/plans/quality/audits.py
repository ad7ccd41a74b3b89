"""Audits for data that satisfies every constraint but can still distort reports."""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import (
    AGE_BANDS,
    HOUSEHOLD_HEADS,
    HOUSEHOLDS,
    INCOME,
    INDICATORS,
    MEAN_INCOME,
    TERRITORY,
    UNKNOWN_NEIGHBOURHOOD,
)
from recenso.functions.arithmetic import safe_divide
from recenso.functions.text import is_non_empty
from recenso.model.census import Census
from recenso.model.indicators import presence_flag
from recenso.model.territory import MUNICIPALITY_KEY, LOCATION_KEY, REGIONAL_KEY
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.operators.ordered import exact_median
from recenso.session import materialize
from recenso.sources.tables import read_source

# Modified z-score constants (Iglewicz and Hoaglin): the standard normal upper quartile and their outlier threshold.
NORMAL_QUARTILE = 0.6745
OUTLIER_THRESHOLD = 3.5


def indicator_coverage(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count the sectors with a missing, all-null or complete row, per municipality and indicator."""
    coverage_exprs = []
    for table in INDICATORS:
        non_null_count_expr = " + ".join(
            f"int({measure} IS NOT NULL)" for measure in table.values
        )
        coverage_exprs.append(
            f"'{table.name}', {presence_flag(table)}, {non_null_count_expr}, {len(table.values)}"
        )
    stack_expr = f"stack({len(coverage_exprs)}, {', '.join(coverage_exprs)}) AS (indicador, present, known, measures)"
    return aggregate(
        Census(spark, staging_dir)
        .profile(*INDICATORS)
        .selectExpr("cd_municipio", stack_expr),
        ["cd_municipio", "indicador"],
        qtd_setores="count(*)",
        missing_sectors="count_if(NOT present)",
        empty_sectors="count_if(present AND known = 0)",
        complete_sectors="count_if(known = measures)",
        coverage="count_if(known > 0) / count(*)",
    )


def cross_file_consistency(
    spark: SparkSession, staging_dir: str, tolerance_percent: int = 10
) -> DataFrame:
    """Count the sectors per municipality whose resident, household or adult totals differ between two files.

    A cluster of mismatches suggests files from different releases, or rows with incorrect sector codes.
    Two values mismatch if they differ by more than `tolerance_percent` of the larger absolute value.
    """
    adults_expr = " + ".join(
        f"double({band})" for band, age in AGE_BANDS.items() if age >= 15
    )
    comparisons = {
        "residents": ("pop_total", "moradores_domicilios"),
        "households": (HOUSEHOLDS, HOUSEHOLD_HEADS),
        "adults": (
            adults_expr,
            "double(alf_15mais_sabe_ler) + alf_15mais_nao_sabe_ler",
        ),
    }
    pair_exprs = [
        f"'{metric}', double({left}), double({right})"
        for metric, (left, right) in comparisons.items()
    ]
    stack_expr = (
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (figure, one, other)"
    )
    return aggregate(
        Census(spark, staging_dir)
        .profile(*INDICATORS)
        .selectExpr("cd_municipio", stack_expr)
        .dropna(),
        ["cd_municipio", "figure"],
        compared_sectors="count(*)",
        disagreeing_sectors=f"count_if(100 * abs(one - other) > {tolerance_percent} * greatest(abs(one), abs(other)))",
        largest_gap="max(abs(one - other))",
    )


def territory_name_conflicts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return territory codes with conflicting names, including the name the model uses and the most frequent one."""
    levels_sql = "'municipio', cd_mun, nm_mun, 'regional', cd_subdist, nm_subdist, 'bairro', cd_bairro, nm_bairro"
    names_df = (
        read_source(spark, staging_dir, TERRITORY)
        .filter(is_non_empty("cd_mun"))
        .selectExpr(
            "cd_mun AS cd_municipio", f"stack(3, {levels_sql}) AS (level, code, name)"
        )
        .filter(f"{is_non_empty('code')} AND {is_non_empty('name')}")
    )
    group_key = ["cd_municipio", "level", "code"]
    return aggregate(
        aggregate(names_df, [*group_key, "name"], uses="count(*)"),
        group_key,
        spellings="count(*)",
        registros="sum(uses)",
        smallest_name="min(name)",
        usual_name="min(struct(-uses, name)).name",
        usual_rows="max(uses)",
    ).filter("spellings > 1")


def neighbourhood_identity_audit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find neighbourhoods that the reports split across sub-districts or merge with another of the same name."""
    census = Census(spark, staging_dir)
    sectors = census.profile().filter(f"cd_bairro <> '{UNKNOWN_NEIGHBOURHOOD}'")
    locations = materialize(
        census.with_names(
            aggregate(sectors, LOCATION_KEY, qtd_setores="count(*)"), ["nm_bairro"]
        )
    )
    keys_by_metric = {
        "regionals_spanned": ["cd_municipio", "cd_bairro"],
        "namesakes": [*REGIONAL_KEY, "nm_bairro"],
    }
    audit_df = locations
    for metric, key in keys_by_metric.items():
        audit_df = join_lookup(
            audit_df,
            aggregate(locations, key, **{metric: "count(*)"}).filter(f"{metric} > 1"),
            key,
            "left",
        )
    return audit_df.filter("regionals_spanned > 1 OR namesakes > 1").selectExpr(
        *LOCATION_KEY,
        "nm_bairro",
        "qtd_setores",
        *(f"coalesce({metric}, 1) AS {metric}" for metric in keys_by_metric),
    )


def income_outlier_sectors(
    spark: SparkSession, staging_dir: str, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find sectors whose mean income is an outlier within their municipality.

    Uses the modified z-score with exact medians, so the baseline is robust to the outliers themselves.
    """
    sectors = Census(spark, staging_dir).profile(INCOME).filter(f"{MEAN_INCOME} > 0")
    sectors = materialize(sectors.selectExpr("cd_setor", "cd_municipio", MEAN_INCOME))
    medians = exact_median(sectors, MUNICIPALITY_KEY, MEAN_INCOME, "median_income")
    baselines = exact_median(
        join_lookup(sectors, medians, MUNICIPALITY_KEY, "left"),
        [*MUNICIPALITY_KEY, "median_income"],
        f"abs({MEAN_INCOME} - median_income)",
        "median_deviation",
    )
    z_score_expr = safe_divide(
        f"{NORMAL_QUARTILE}D * ({MEAN_INCOME} - median_income)", "median_deviation"
    )
    scored_df = join_lookup(sectors, baselines, MUNICIPALITY_KEY, "left").selectExpr(
        "*", f"{z_score_expr} AS robust_z"
    )
    return scored_df.filter(f"abs(robust_z) > {threshold}")
