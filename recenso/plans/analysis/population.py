"""Population analyses: age structure and literacy by territory."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import AGE_BANDS, LITERACY, LITERACY_BANDS, POPULATION
from recenso.functions.arithmetic import safe_divide, weighted_mean, cast_to_decimal
from recenso.model.census import Census
from recenso.model.indicators import illiteracy_rate
from recenso.model.territory import MUNICIPALITY_KEY, REGIONAL_KEY
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup, with_totals
from recenso.session import materialize


def _sum_age_bands(start: int, end: float = math.inf) -> str:
    """Build a SQL expression that sums the age bands whose lower bound is in [`start`, `end`)."""
    return (
        "("
        + (
            " + ".join(band for band, age in AGE_BANDS.items() if start <= age < end)
            or "0"
        )
        + ")"
    )


def age_structure(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute each municipality's population by age group, dependency ratio, sex ratio and median age.

    Only sectors with complete sex and age counts are used, so all metrics cover the same population.
    The median is interpolated within its age band; in the open-ended band it is the lower bound.
    """
    count_columns = ["pop_masculina", "pop_feminina", *AGE_BANDS]
    sectors = (
        Census(spark, staging_dir)
        .profile(POPULATION)
        .filter(" AND ".join(f"{name} >= 0" for name in count_columns))
    )
    totals = aggregate(
        sectors,
        MUNICIPALITY_KEY,
        qtd_setores="count(*)",
        **{name: cast_to_decimal(f"try_sum({name})") for name in count_columns},
    )
    half_population = f"double({_sum_age_bands(0)}) / 2"
    median_cases = [
        f"WHEN {_sum_age_bands(0, end)} >= {half_population} THEN {start} + {end - start} * {safe_divide(f'{half_population} - {_sum_age_bands(0, start)}', band)}"
        for (band, start), (_, end) in pairwise(AGE_BANDS.items())
    ]
    return totals.selectExpr(
        "cd_municipio",
        "qtd_setores",
        f"try_cast({_sum_age_bands(0, 15)} AS bigint) AS pop_0_14",
        f"try_cast({_sum_age_bands(15, 60)} AS bigint) AS pop_15_59",
        f"try_cast({_sum_age_bands(60)} AS bigint) AS pop_60_mais",
        f"{safe_divide(f'{_sum_age_bands(0, 15)} + {_sum_age_bands(60)}', _sum_age_bands(15, 60))} AS dependency_ratio",
        f"{safe_divide('pop_masculina', 'pop_feminina')} AS sex_ratio",
        f"CASE {' '.join(median_cases)} WHEN {half_population} > 0 THEN {max(AGE_BANDS.values())} END AS median_age",
    )


def illiteracy_by_age(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute each sub-district's illiteracy rate by age band and its age-standardised rate.

    Standardisation uses the national age distribution. Illiteracy rises with age, so crude rates
    would be biased against sub-districts with older populations.
    """
    agg_exprs = {}
    for band in LITERACY_BANDS:
        literate = f"alf_{band}_sabe_ler"
        illiterate = f"alf_{band}_nao_sabe_ler"
        has_valid_counts = f"{literate} >= 0 AND {illiterate} >= 0"
        agg_exprs[f"illiterate_{band}"] = (
            f"sum(IF({has_valid_counts}, double({illiterate}), 0))"
        )
        agg_exprs[f"people_{band}"] = (
            f"sum(IF({has_valid_counts}, double({illiterate}) + {literate}, 0))"
        )
    regionals = materialize(
        aggregate(
            Census(spark, staging_dir).profile(LITERACY), REGIONAL_KEY, **agg_exprs
        )
    )
    age_weights = aggregate(
        regionals,
        [],
        **{f"weight_{band}": f"sum(people_{band})" for band in LITERACY_BANDS},
    )

    rates = {
        band: safe_divide(f"illiterate_{band}", f"people_{band}")
        for band in LITERACY_BANDS
    }
    standardised_rate = safe_divide(
        " + ".join(f"{rate} * weight_{band}" for band, rate in rates.items()),
        " + ".join(f"weight_{band}" for band in rates),
    )
    return with_totals(regionals, age_weights).selectExpr(
        *REGIONAL_KEY,
        *(f"{rate} AS rate_{band}" for band, rate in rates.items()),
        f"{standardised_rate} AS standardised_rate",
    )


def smoothed_illiteracy(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Shrink each sector's illiteracy rate towards the municipal rate using empirical Bayes smoothing.

    Extreme crude rates mostly come from sampling noise in small sectors, so the estimator of
    Marshall (1991) shrinks those the most. `own_weight` is the weight of the sector's crude rate.
    """
    sectors = Census(spark, staging_dir).profile(LITERACY)
    sectors = sectors.filter(
        "alf_15mais_sabe_ler >= 0 AND alf_15mais_nao_sabe_ler >= 0"
    ).selectExpr(
        "cd_setor",
        "cd_municipio",
        "double(alf_15mais_sabe_ler) + alf_15mais_nao_sabe_ler AS people",
        f"{illiteracy_rate()} AS crude_rate",
    )
    sectors = materialize(sectors.filter("people > 0"))
    moments = aggregate(
        sectors,
        MUNICIPALITY_KEY,
        municipal_rate=weighted_mean("crude_rate", "people"),
        mean_square=weighted_mean("crude_rate * crude_rate", "people"),
        mean_people="avg(people)",
    )
    # Between-sector variance after subtracting the sampling variance.
    between_variance = "greatest(mean_square - municipal_rate * municipal_rate - municipal_rate / mean_people, 0)"
    crude_rate_weight = f"coalesce({safe_divide(between_variance, f'{between_variance} + municipal_rate / people')}, 0)"
    return join_lookup(sectors, moments, MUNICIPALITY_KEY, "left").selectExpr(
        "cd_setor",
        "cd_municipio",
        "crude_rate",
        "municipal_rate",
        f"{crude_rate_weight} AS own_weight",
        f"municipal_rate + {crude_rate_weight} * (crude_rate - municipal_rate) AS smoothed_rate",
    )
