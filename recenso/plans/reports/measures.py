"""Metrics for the five reports, computed from a profile with one row per sector.

The reports group by name, so neighbourhoods with the same name in a sub-district are combined. Every
metric is computed per municipality, so the same code serves both municipal and national reports.

If the profile has no name columns, pass a `NameResolver`. Sectors are then pre-aggregated by location
code and names are joined onto the aggregates, which avoids a second shuffle of the sector rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from recenso.catalog import HOUSEHOLD_HEADS, HOUSEHOLDS, MEAN_INCOME
from recenso.functions.arithmetic import (
    all_positive,
    safe_divide,
    ratio_of_sums,
    round_scaled,
    deterministic_sum,
    cast_to_decimal,
)
from recenso.model.territory import LOCATION_KEY
from recenso.operators.grouping import aggregate
from recenso.operators.ordered import exact_median
from recenso.operators.scores import composite_score

NameResolver = Callable[[DataFrame, Sequence[str]], DataFrame]

REPORT_NAME_COLUMNS = ("nm_regional", "nm_bairro")
NEIGHBOURHOOD_KEY = ("cd_municipio", "cd_regional", "nm_bairro")
NEIGHBOURHOOD_GROUP = ("cd_municipio", "cd_regional", "nm_regional", "nm_bairro")

DENSITY_TOP_N = 10
DENSITY_SORT_ORDER = ("densidade_demografica DESC", "nm_regional", "nm_bairro")
# Minimum household count for a neighbourhood to be included in a report.
SANITATION_MIN_HOUSEHOLDS = 30
VULNERABILITY_MIN_HOUSEHOLDS = 20

# Whether a higher indicator value increases (+1) or decreases (-1) vulnerability.
VULNERABILITY_SIGNS = {"income": -1, "sewer": -1, "illiteracy": +1}
# Profile columns required by the vulnerability index.
VULNERABILITY_INPUTS = (
    *NEIGHBOURHOOD_GROUP,
    HOUSEHOLD_HEADS,
    MEAN_INCOME,
    HOUSEHOLDS,
    "esgoto_rede_geral",
    "has_alfabetizacao",
    "alf_15mais_sabe_ler",
    "alf_15mais_nao_sabe_ler",
)


def _partial_sums_with_names(
    profile: DataFrame,
    group_cols: Sequence[str],
    naming: NameResolver | None,
    **sum_exprs: str,
) -> DataFrame:
    """Pre-aggregate `sum_exprs` and resolve any missing name columns. May return several rows per group."""
    if naming is None:
        return aggregate(profile, group_cols, **sum_exprs)
    key_cols = dict.fromkeys(
        [*LOCATION_KEY, *(column for column in group_cols if column in profile.columns)]
    )
    return naming(
        aggregate(profile, list(key_cols), **sum_exprs),
        [column for column in group_cols if column not in key_cols],
    )


def _aggregate_population(
    profile: DataFrame,
    group_cols: Sequence[str],
    naming: NameResolver | None,
    **extra_aggs: str,
) -> DataFrame:
    """Compute the sector count, total population and total area of each group."""
    sum_exprs = {
        "sectors": "count(*)",
        "residents": f"sum({cast_to_decimal('pop_total')})",
        "area": deterministic_sum("area_km2"),
    }
    return aggregate(
        _partial_sums_with_names(
            profile, [*group_cols, "id_bairro"], naming, **sum_exprs
        ),
        group_cols,
        **extra_aggs,
        qtd_setores="sum(sectors)",
        pop_total="try_cast(sum(residents) AS bigint)",
        area_km2_total=deterministic_sum("area"),
    )


def regional_population(
    profile: DataFrame, naming: NameResolver | None = None
) -> DataFrame:
    """Compute neighbourhood and sector counts, population, area and density per sub-district name.

    Sectors with a null population still count towards the area.
    """
    totals_df = _aggregate_population(
        profile,
        ["cd_municipio", "nm_regional"],
        naming,
        qtd_bairros="count(DISTINCT id_bairro)",
    )
    return totals_df.selectExpr(
        "*", f"{safe_divide('pop_total', 'area_km2_total')} AS densidade_demografica"
    )


def neighbourhood_density(
    profile: DataFrame, naming: NameResolver | None = None
) -> DataFrame:
    """Compute the density of each neighbourhood with a positive area and a non-null population."""
    totals_df = _aggregate_population(
        profile, ["cd_municipio", *REPORT_NAME_COLUMNS], naming
    )
    return totals_df.filter("area_km2_total > 0 AND pop_total IS NOT NULL").selectExpr(
        "* EXCEPT (area_km2_total)",
        f"{round_scaled('area_km2_total', 4)} AS area_km2_total",
        f"{round_scaled(safe_divide('pop_total', 'area_km2_total'), 2)} AS densidade_demografica",
    )


def mean_to_median_income(profile: DataFrame) -> DataFrame:
    """Divide each neighbourhood's mean income, weighted by household heads, by the median of its sector medians."""
    valid_df = profile.filter(
        all_positive(HOUSEHOLD_HEADS, MEAN_INCOME, "renda_mediana_responsavel")
    )
    sum_inputs = {
        "earnings": f"{MEAN_INCOME} * {HOUSEHOLD_HEADS}",
        "heads": HOUSEHOLD_HEADS,
    }
    return (
        exact_median(
            valid_df,
            NEIGHBOURHOOD_GROUP,
            "renda_mediana_responsavel",
            "renda_mediana_bairro",
            sum_inputs,
        )
        .selectExpr(
            *NEIGHBOURHOOD_GROUP,
            "earnings / heads AS renda_media_ponderada",
            "renda_mediana_bairro",
        )
        .selectExpr(
            "*",
            f"{safe_divide('renda_media_ponderada', 'renda_mediana_bairro')} AS razao_media_mediana",
        )
    )


def _aggregate_living_conditions(
    profile: DataFrame,
    group_cols: Sequence[str],
    min_households: int,
    naming: NameResolver | None,
    **ratios: tuple[str, str],
) -> DataFrame:
    """Compute mean `income`, `sewer` coverage and any extra `ratios` for groups with at least `min_households`.

    Each ratio is a (numerator, denominator) pair. Sectors with a suppressed income or sewer count
    remain in the denominator, which lowers the result.
    """
    ratios = {"sewer": ("esgoto_rede_geral", HOUSEHOLDS)} | ratios
    sum_exprs = {
        "earnings": deterministic_sum(f"{MEAN_INCOME} * {HOUSEHOLD_HEADS}"),
        "heads": deterministic_sum(HOUSEHOLD_HEADS),
    }
    for name, (numerator, denominator) in ratios.items():
        sum_exprs |= {
            f"{name}_part": f"sum(double({numerator}))",
            f"{name}_whole": f"sum(double({denominator}))",
        }
    aggregated_df = aggregate(
        _partial_sums_with_names(
            profile.filter(all_positive(HOUSEHOLD_HEADS, HOUSEHOLDS)),
            group_cols,
            naming,
            **sum_exprs,
        ),
        group_cols,
        households="sum(sewer_whole)",
        income=safe_divide(deterministic_sum("earnings"), deterministic_sum("heads")),
        **{name: ratio_of_sums(f"{name}_part", f"{name}_whole") for name in ratios},
    )
    return aggregated_df.filter(f"households >= {min_households}").drop("households")


def sewer_and_income(
    profile: DataFrame,
    min_households: int = SANITATION_MIN_HOUSEHOLDS,
    naming: NameResolver | None = None,
) -> DataFrame:
    """Compute each neighbourhood's sewer coverage percentage and mean income."""
    return _aggregate_living_conditions(
        profile, NEIGHBOURHOOD_GROUP, min_households, naming
    ).selectExpr(
        *NEIGHBOURHOOD_GROUP,
        f"{round_scaled('sewer', 4)} * 100 AS perc_esgoto",
        f"{round_scaled('income', 2)} AS renda_media_bairro",
    )


def vulnerability_indicators(
    profile: DataFrame,
    group_cols: Sequence[str] = NEIGHBOURHOOD_GROUP,
    min_households: int = VULNERABILITY_MIN_HOUSEHOLDS,
    naming: NameResolver | None = None,
) -> DataFrame:
    """Compute unrounded `income`, `sewer` and `illiteracy` per neighbourhood, using only sectors with a literacy row."""
    illiteracy_ratio = (
        "alf_15mais_nao_sabe_ler",
        "double(alf_15mais_sabe_ler) + alf_15mais_nao_sabe_ler",
    )
    return _aggregate_living_conditions(
        profile.filter("has_alfabetizacao"),
        group_cols,
        min_households,
        naming,
        illiteracy=illiteracy_ratio,
    )


def vulnerability_scores(
    profile: DataFrame,
    min_households: int = VULNERABILITY_MIN_HOUSEHOLDS,
    naming: NameResolver | None = None,
) -> DataFrame:
    """Compute each neighbourhood's three indicators and the signed sum of their z-scores within its municipality."""
    indicators_df = vulnerability_indicators(
        profile, min_households=min_households, naming=naming
    )
    return composite_score(
        indicators_df, VULNERABILITY_SIGNS, "score", ["cd_municipio"]
    ).selectExpr(
        *NEIGHBOURHOOD_GROUP,
        f"{round_scaled('income', 2)} AS renda_media",
        f"{round_scaled('sewer * 100', 2)} AS perc_esgoto",
        f"{round_scaled('illiteracy * 100', 2)} AS perc_analfabetismo",
        f"{round_scaled('score', 2)} AS indice_vulnerabilidade",
    )
