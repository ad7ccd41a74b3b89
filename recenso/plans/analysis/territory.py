"""Rollups, comparable areas and distinct counts over the territorial hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenso.catalog import (
    HOUSEHOLD_HEADS,
    HOUSEHOLDS,
    INCOME,
    MEAN_INCOME,
    POPULATION,
    SANITATION,
    TERRITORY,
    UNKNOWN_NEIGHBOURHOOD,
    UNKNOWN_REGIONAL,
)
from recenso.functions.arithmetic import all_positive, safe_divide, cast_to_decimal
from recenso.functions.text import is_non_empty
from recenso.model.census import Census
from recenso.model.territory import LOCATION_KEY, REGIONAL_KEY
from recenso.operators.components import connected_components
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.session import materialize
from recenso.sources.tables import read_source

# Distinct counts are exact up to 2**14 and have a standard error of 0.8% beyond.
SKETCH_BITS = 14


def territory_rollup(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Roll up sector count, population, households, area, density and mean income from neighbourhood to country.

    Sectors are pre-aggregated by neighbourhood, so only those rows are expanded across the five levels.
    """
    census = Census(spark, staging_dir)
    valid_heads = (
        f"IF({all_positive(HOUSEHOLD_HEADS, MEAN_INCOME)}, {HOUSEHOLD_HEADS}, NULL)"
    )
    measures = {
        "sectors": "1",
        "residents": cast_to_decimal("pop_total"),
        "households": cast_to_decimal(HOUSEHOLDS),
        "area": "area_km2",
        "heads": valid_heads,
        "earnings": f"{valid_heads} * {MEAN_INCOME}",
    }
    agg_exprs = {name: f"sum({expr})" for name, expr in measures.items()}
    neighbourhoods = aggregate(
        census.profile(POPULATION, INCOME, SANITATION), LOCATION_KEY, **agg_exprs
    )
    level_expr = "array('bairro', 'regional', 'municipio', 'uf', 'pais')[bit_count(grouping_id())] AS level"
    totals = [F.sum(name).alias(name) for name in measures]
    rolled_up = (
        census.with_names(neighbourhoods, ["cd_uf"])
        .rollup("cd_uf", *LOCATION_KEY)
        .agg(F.expr(level_expr), *totals)
    )
    return rolled_up.selectExpr(
        "level",
        "cd_uf",
        *LOCATION_KEY,
        "sectors AS qtd_setores",
        "try_cast(residents AS bigint) AS pop_total",
        "try_cast(households AS bigint) AS domicilios_pp_ocupados",
        "area AS area_km2_total",
        f"{safe_divide('residents', 'area')} AS densidade_demografica",
        f"{safe_divide('earnings', 'heads')} AS renda_media",
    )


def comparable_areas(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Group sub-districts into the smallest areas that do not split any neighbourhood.

    Within such an area, totals by sub-district and totals by neighbourhood cover the same sectors.
    """
    sectors = (
        Census(spark, staging_dir)
        .profile()
        .filter(f"cd_regional <> '{UNKNOWN_REGIONAL}'")
    )
    locations = materialize(aggregate(sectors, LOCATION_KEY, sectors="count(*)"))

    # An edge from each of a neighbourhood's sub-districts to the first connects them without generating all pairs.
    neighbourhood_key = ["cd_municipio", "cd_bairro"]
    known_locations = locations.filter(f"cd_bairro <> '{UNKNOWN_NEIGHBOURHOOD}'")
    split_neighbourhoods = aggregate(
        known_locations, neighbourhood_key, other="min(cd_regional)", spans="count(*)"
    ).filter("spans > 1")
    edges = join_lookup(
        known_locations, split_neighbourhoods, neighbourhood_key
    ).selectExpr("cd_municipio AS graph", "cd_regional AS node", "other")
    components = connected_components(edges).toDF(*REGIONAL_KEY, "area_id")

    regionals = join_lookup(
        aggregate(locations, REGIONAL_KEY, sectors="sum(sectors)"),
        components,
        REGIONAL_KEY,
        "left",
    )
    regionals = materialize(
        regionals.selectExpr(
            *REGIONAL_KEY, "coalesce(area_id, cd_regional) AS area_id", "sectors"
        )
    )
    area_key = ["cd_municipio", "area_id"]
    area_sizes = aggregate(
        regionals, area_key, area_regionals="count(*)", area_sectors="sum(sectors)"
    )
    return join_lookup(regionals, area_sizes, area_key, "left").drop("sectors")


def approx_distinct_territories(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Estimate distinct sector and neighbourhood counts in the raw territory file, per state and nationally.

    Uses a single scan and does not shuffle the codes. Theta sketches retain the smallest hashes, so
    row order and duplicates do not affect the estimate.
    """
    hash_exprs = {
        "approx_setores": f"IF({is_non_empty('cd_setor')}, xxhash64(cd_setor), NULL)",
        "approx_bairros": f"IF({is_non_empty('cd_mun')} AND {is_non_empty('cd_bairro')}, xxhash64(cd_mun, cd_bairro), NULL)",
    }
    state_sketches = aggregate(
        read_source(spark, staging_dir, TERRITORY, ["cd_uf", "cd_mun", "cd_bairro"]),
        ["cd_uf"],
        registros="count(*)",
        **{
            name: f"theta_sketch_agg({expr}, {SKETCH_BITS})"
            for name, expr in hash_exprs.items()
        },
    )
    national_sketches = aggregate(
        state_sketches,
        [],
        registros="coalesce(sum(registros), 0)",
        **{name: f"theta_union_agg({name}, {SKETCH_BITS})" for name in hash_exprs},
    )
    count_exprs = [
        "registros",
        *(f"theta_sketch_estimate({name}) AS {name}" for name in hash_exprs),
    ]
    return state_sketches.selectExpr("'uf' AS level", "cd_uf", *count_exprs).union(
        national_sketches.selectExpr("'pais'", "NULL", *count_exprs)
    )
