"""Nationwide neighbourhood similarity search and PCA on the three vulnerability indicators."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import INCOME, LITERACY, SANITATION
from recenso.functions.arithmetic import number
from recenso.model.census import Census
from recenso.operators.neighbours import nearest_outside_group
from recenso.operators.scores import standardise
from recenso.plans.reports.measures import (
    NEIGHBOURHOOD_KEY,
    VULNERABILITY_SIGNS,
    vulnerability_indicators,
)


def _standardised_neighbourhoods(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the neighbourhoods that have all three indicators, with z-scores computed nationally."""
    profile = Census(spark, staging_dir).profile(
        INCOME, SANITATION, LITERACY, names=["nm_bairro"]
    )
    indicators = list(VULNERABILITY_SIGNS)
    return standardise(
        vulnerability_indicators(profile, NEIGHBOURHOOD_KEY).dropna(subset=indicators),
        indicators,
    )


def similar_neighbourhoods(
    spark: SparkSession, staging_dir: str, peers: int = 5
) -> DataFrame:
    """Find each neighbourhood's most similar peers in other municipalities by income, sewer coverage and illiteracy.

    Uses an exact nearest-neighbour search. Constant indicators do not contribute to the distance.
    """
    feature_exprs = [f"coalesce(z_{name}, 0D)" for name in VULNERABILITY_SIGNS]
    neighbourhoods = _standardised_neighbourhoods(spark, staging_dir)
    return nearest_outside_group(
        neighbourhoods, NEIGHBOURHOOD_KEY, "cd_municipio", feature_exprs, peers
    ).selectExpr(
        *NEIGHBOURHOOD_KEY,
        "ranking",
        *(f"peer.{column} AS peer_{column}" for column in NEIGHBOURHOOD_KEY),
        "distance",
    )


def vulnerability_pca(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute a vulnerability score that weights the indicators by their first principal component instead of equally.

    The 3x3 covariance matrix is computed in a single aggregation. Returns no rows if any indicator is constant.
    """
    signed_scores = {
        name: f"{sign} * z_{name}" for name, sign in VULNERABILITY_SIGNS.items()
    }
    neighbourhoods = _standardised_neighbourhoods(spark, staging_dir).dropna(
        subset=[f"z_{name}" for name in signed_scores]
    )
    pairs = product(signed_scores.values(), repeat=2)
    covariances = neighbourhoods.selectExpr(
        *(f"coalesce(covar_samp({x}, {y}), 0)" for x, y in pairs)
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(tuple(covariances), (len(signed_scores), len(signed_scores)))
    )
    weights = (
        eigenvectors[:, -1] if eigenvectors[:, -1].sum() >= 0 else -eigenvectors[:, -1]
    )
    return neighbourhoods.selectExpr(
        *NEIGHBOURHOOD_KEY,
        f"{' + '.join(f'{number(weight)} * {term}' for weight, term in zip(weights, signed_scores.values()))} AS score",
        *(
            f"{number(weight)} AS {name}_weight"
            for weight, name in zip(weights, signed_scores)
        ),
        f"{number(eigenvalues[-1] / len(signed_scores))} AS explained_share",
    )
