"""Vulnerability rankings for sectors and neighbourhoods."""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import (
    HOUSEHOLD_HEADS,
    HOUSEHOLDS,
    INCOME,
    LITERACY,
    MEAN_INCOME,
    SANITATION,
)
from recenso.functions.arithmetic import round_scaled
from recenso.model.census import Census
from recenso.model.indicators import illiteracy_rate, sewer_share
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.operators.ordered import running_sums, value_ranks
from recenso.operators.scores import composite_score, standardise
from recenso.plans.reports.measures import (
    NEIGHBOURHOOD_KEY,
    VULNERABILITY_MIN_HOUSEHOLDS,
    VULNERABILITY_SIGNS,
    vulnerability_indicators,
)
from recenso.session import materialize


def sector_vulnerability_ranking(
    spark: SparkSession,
    staging_dir: str,
    min_households: int = VULNERABILITY_MIN_HOUSEHOLDS,
) -> DataFrame:
    """Compute each sector's vulnerability index against a national baseline, with its 1-based rank and decile.

    This reveals vulnerable sectors that neighbourhood averages hide.
    """
    sectors = (
        Census(spark, staging_dir)
        .profile(INCOME, SANITATION, LITERACY)
        .filter(f"{HOUSEHOLDS} >= {min_households} AND {HOUSEHOLD_HEADS} > 0")
        .selectExpr(
            "cd_setor",
            "cd_municipio",
            f"{MEAN_INCOME} AS income",
            f"{sewer_share()} AS sewer",
            f"{illiteracy_rate()} AS illiteracy",
        )
        .dropna(subset=list(VULNERABILITY_SIGNS))
    )
    scored = composite_score(sectors, VULNERABILITY_SIGNS, "score").filter(
        "score IS NOT NULL"
    )
    index_expr = f"{round_scaled('score', 2)} AS indice_vulnerabilidade"
    scored = scored.selectExpr("cd_setor", "cd_municipio", index_expr, "1L AS place")
    return running_sums(
        scored, [], ["indice_vulnerabilidade DESC", "cd_setor"], ["place"]
    ).selectExpr(
        "cd_setor",
        "cd_municipio",
        "indice_vulnerabilidade",
        "place_before + 1 AS ranking",
        "int(1 + (10 * place_before) DIV place_total) AS decile",
    )


def vulnerability_rank_stability(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rank neighbourhoods by vulnerability within each municipality, with all indicators and leaving out each in turn.

    A rank that is stable across all four variants does not depend on a single indicator. Equal
    rounded scores share a rank.
    """
    profile = Census(spark, staging_dir).profile(
        INCOME, SANITATION, LITERACY, names=["nm_bairro"]
    )
    indicators = list(VULNERABILITY_SIGNS)
    z_scores = standardise(
        vulnerability_indicators(profile, NEIGHBOURHOOD_KEY),
        indicators,
        ["cd_municipio"],
    )

    omitted_by_variant = {"ranking": None} | {
        f"ranking_without_{name}": name for name in indicators
    }
    stack_args = []
    for variant, omitted in omitted_by_variant.items():
        score_expr = " + ".join(
            f"{sign} * z_{name}"
            for name, sign in VULNERABILITY_SIGNS.items()
            if name != omitted
        )
        stack_args.append(f"'{variant}', {round_scaled(score_expr, 2)}")
    scored = z_scores.dropna(subset=[f"z_{name}" for name in indicators]).selectExpr(
        *NEIGHBOURHOOD_KEY,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (variant, score)",
    )
    scored = materialize(scored)
    group_key = ["cd_municipio", "variant"]
    ranked = join_lookup(
        scored,
        value_ranks(scored, group_key, "score", descending=True),
        [*group_key, "score"],
    )
    rank_exprs = {
        variant: f"max(IF(variant = '{variant}', first_rank, NULL))"
        for variant in omitted_by_variant
    }
    return aggregate(ranked, NEIGHBOURHOOD_KEY, **rank_exprs)
