"""Territory dimensions: municipalities, sub-districts (regional), neighbourhoods (bairro) and sectors.

Codes below the municipality level are only unique within it, so `cd_municipio` is part of every key.
If a code has several name spellings, the minimum is kept so that the result is independent of row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenso.catalog import (
    MUNICIPALITY,
    UNKNOWN_NEIGHBOURHOOD,
    UNKNOWN_NEIGHBOURHOOD_NAME,
    UNKNOWN_REGIONAL,
    UNKNOWN_REGIONAL_NAME,
)
from recenso.functions.parsing import parse_decimal
from recenso.functions.text import (
    blank_to_null,
    composite_key,
    hash_columns,
    is_non_empty,
    default_if_blank,
)
from recenso.operators.grouping import aggregate, min_per_key
from recenso.operators.joins import join_lookup

MUNICIPALITY_KEY = ("cd_municipio",)
REGIONAL_KEY = ("cd_municipio", "cd_regional")
LOCATION_KEY = ("cd_municipio", "cd_regional", "cd_bairro")
NAME_COLUMNS = ("cd_uf", "nm_uf", "nm_municipio", "nm_regional", "nm_bairro")

# Expressions that derive `LOCATION_KEY` from the staged territory columns.
STAGED_LOCATION_EXPRS = (
    "cd_mun AS cd_municipio",
    f"{default_if_blank('cd_subdist', UNKNOWN_REGIONAL)} AS cd_regional",
    f"{default_if_blank('cd_bairro', UNKNOWN_NEIGHBOURHOOD)} AS cd_bairro",
)
_NEIGHBOURHOOD_ID = f"{composite_key('cd_bairro', 'cd_regional')} AS id_bairro"
# A sector's minimum area is taken lexicographically, before parsing, so '10,2' is chosen over '9,5'.
_SECTOR_ATTRIBUTES = {
    "situacao": "min(situacao)",
    "area_km2": parse_decimal("min(area_text)"),
}


def select_territory_rows(
    staged: DataFrame, municipality: str | None = None
) -> DataFrame:
    """Select territory rows with model column names, for one municipality or for all with a non-empty code."""
    filtered_df = staged.filter(
        is_non_empty("cd_mun")
        if municipality is None
        else F.col("cd_mun") == municipality
    )
    return filtered_df.selectExpr(
        "cd_setor",
        *STAGED_LOCATION_EXPRS,
        "cd_uf",
        "nm_uf",
        "nm_mun AS nm_municipio",
        f"{blank_to_null('nm_subdist')} AS nm_regional",
        f"{blank_to_null('nm_bairro')} AS nm_bairro",
        "situacao",
        f"{blank_to_null('area_km2')} AS area_text",
    ).selectExpr("*", _NEIGHBOURHOOD_ID)


def build_municipalities(rows: DataFrame) -> DataFrame:
    """Return one row per municipality, with its name and state. Empty strings count as valid names here."""
    return min_per_key(rows, MUNICIPALITY_KEY, MUNICIPALITY.values)


def build_regionals(rows: DataFrame) -> DataFrame:
    """Return one row per sub-district, including those with no sectors."""
    return min_per_key(rows, REGIONAL_KEY, ["nm_regional"]).selectExpr(
        *REGIONAL_KEY,
        f"{default_if_blank('nm_regional', UNKNOWN_REGIONAL_NAME)} AS nm_regional",
    )


def build_neighbourhoods(rows: DataFrame) -> DataFrame:
    """Return one row per neighbourhood and sub-district. A neighbourhood spanning two sub-districts has two rows."""
    return min_per_key(rows, LOCATION_KEY, ["nm_bairro"]).selectExpr(
        *LOCATION_KEY,
        _NEIGHBOURHOOD_ID,
        f"{default_if_blank('nm_bairro', UNKNOWN_NEIGHBOURHOOD_NAME)} AS nm_bairro",
    )


def build_sector_listings(rows: DataFrame) -> DataFrame:
    """Return one row per (sector, neighbourhood) pair, without validation."""
    return aggregate(
        rows.filter(is_non_empty("cd_setor")),
        ["cd_setor", "cd_municipio", "id_bairro"],
        **_SECTOR_ATTRIBUTES,
    )


def validate_sectors(rows: DataFrame) -> DataFrame:
    """Return one row per sector code, with its validation error in `fault` (null if valid).

    The fault is 'several_places' if the sector has conflicting locations, otherwise 'negative_area' if its area is negative.
    """
    hashed_df = rows.filter(is_non_empty("cd_setor")).selectExpr(
        "*", f"{hash_columns(*LOCATION_KEY)} AS place"
    )
    sectors = aggregate(
        hashed_df,
        ["cd_setor"],
        **{column: f"min({column})" for column in LOCATION_KEY},
        **_SECTOR_ATTRIBUTES,
        scattered="min(place) <> max(place)",
    )
    fault_expr = "CASE WHEN scattered THEN 'several_places' WHEN area_km2 < 0 THEN 'negative_area' END AS fault"
    return sectors.selectExpr(
        "cd_setor", *LOCATION_KEY, _NEIGHBOURHOOD_ID, *_SECTOR_ATTRIBUTES, fault_expr
    )


def with_names(df: DataFrame, rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the requested `NAME_COLUMNS` to `df`, which must contain the corresponding join keys.

    The dimensions are first joined to each other from the top down, so that `df` is joined only once.
    """
    levels = (
        (build_municipalities, MUNICIPALITY_KEY, MUNICIPALITY.values),
        (build_regionals, REGIONAL_KEY, ["nm_regional"]),
        (build_neighbourhoods, LOCATION_KEY, ["nm_bairro"]),
    )
    lookup_df, join_key = None, None
    for build_dimension, key, available_cols in levels:
        selected_cols = [name for name in available_cols if name in names]
        if selected_cols:
            dimension_df = build_dimension(rows).selectExpr(*key, *selected_cols)
            lookup_df = (
                dimension_df
                if lookup_df is None
                else join_lookup(dimension_df, lookup_df, join_key, "left")
            )
            join_key = key
    return df if lookup_df is None else join_lookup(df, lookup_df, join_key, "left")
