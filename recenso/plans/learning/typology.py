"""Sector typology based on k-means clustering."""

import sys

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import HOUSEHOLDS, INDICATORS, MEAN_INCOME
from recenso.functions.arithmetic import all_positive, number
from recenso.model.census import Census
from recenso.model.indicators import illiteracy_rate, sewer_share
from recenso.operators.kmeans import k_means
from recenso.operators.scores import standardise

_FEATURES = {
    "log_income": f"ln({MEAN_INCOME})",
    "log_density": f"ln(least(pop_total / area_km2, {number(sys.float_info.max)}))",
    "sewer": sewer_share(),
    "illiteracy": illiteracy_rate(),
}


def sector_typology(spark: SparkSession, staging_dir: str, types: int = 5) -> DataFrame:
    """Cluster sectors nationwide by income, density, sewer coverage and illiteracy; cluster 1 has the lowest income.

    Sectors with missing or invalid values are excluded. `distance` is the distance to the cluster centroid.
    """
    sectors = (
        Census(spark, staging_dir)
        .profile(*INDICATORS)
        .filter(all_positive(MEAN_INCOME, "pop_total", "area_km2", HOUSEHOLDS))
        .selectExpr(
            "cd_setor", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
        )
        .filter("sewer BETWEEN 0 AND 1 AND illiteracy BETWEEN 0 AND 1")
    )
    z_score_exprs = [f"coalesce(z_{name}, 0D) AS {name}" for name in _FEATURES]
    standardised = standardise(sectors, list(_FEATURES)).selectExpr(
        "cd_setor", *z_score_exprs
    )
    return k_means(standardised, "cd_setor", list(_FEATURES), types).selectExpr(
        "cd_setor", "cluster_id", "distance"
    )
