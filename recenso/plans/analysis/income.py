"""Income distribution of household heads, with missing-value imputation and outlier removal."""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import HOUSEHOLD_HEADS, INCOME, MEAN_INCOME
from recenso.functions.arithmetic import all_positive, weighted_mean_ignore_nulls
from recenso.model.census import Census
from recenso.model.territory import MUNICIPALITY_KEY, REGIONAL_KEY
from recenso.operators.clipping import sigma_clip
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup, with_totals
from recenso.operators.ordered import running_sums
from recenso.session import materialize

QUANTILE_PERCENTS = (10, 25, 50, 75, 90, 99)
# Accuracy for percentile_approx: the maximum rank error is the number of values divided by this.
QUANTILE_ACCURACY = 10_000


def _read_sector_incomes(
    spark: SparkSession, staging_dir: str, *name_columns: str
) -> DataFrame:
    """Read valid sectors with their mean `income` and number of household `heads`."""
    profile = Census(spark, staging_dir).profile(INCOME, names=name_columns)
    return profile.withColumnsRenamed({MEAN_INCOME: "income", HOUSEHOLD_HEADS: "heads"})


def income_variance_decomposition(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Decompose municipal income variance into within-sector, between-sector and between-neighbourhood components.

    The between-sector component is measured within each neighbourhood. Means are computed first for
    numerical stability: subtracting sums of squares would save two joins, but a single extreme
    income would cause catastrophic cancellation.
    """
    neighbourhood_key = ["cd_municipio", "id_bairro"]
    sectors = materialize(
        _read_sector_incomes(spark, staging_dir)
        .filter(
            f"{all_positive('heads', 'income')} AND variancia_renda_responsavel >= 0"
        )
        .selectExpr(
            *neighbourhood_key,
            "heads",
            "income",
            "variancia_renda_responsavel AS variance",
        )
    )
    neighbourhood_means = aggregate(
        sectors,
        neighbourhood_key,
        local_mean=weighted_mean_ignore_nulls("income", "heads"),
    )
    municipal_means = aggregate(
        sectors,
        MUNICIPALITY_KEY,
        renda_media=weighted_mean_ignore_nulls("income", "heads"),
    )
    sectors_with_means = join_lookup(
        join_lookup(sectors, neighbourhood_means, neighbourhood_key, "left"),
        municipal_means,
        MUNICIPALITY_KEY,
        "left",
    )
    components = {
        "within_sectors": "variance",
        "between_sectors": "pow(income - local_mean, 2)",
        "between_neighbourhoods": "pow(local_mean - renda_media, 2)",
    }
    municipalities = aggregate(
        sectors_with_means,
        MUNICIPALITY_KEY,
        qtd_setores="count(*)",
        renda_media="max(renda_media)",
        **{
            name: f"sum(heads * {term}) / sum(heads)"
            for name, term in components.items()
        },
    )
    return municipalities.selectExpr("*", f"{' + '.join(components)} AS total_variance")


def income_gini(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute the exact Gini coefficient of sector incomes at municipal, state and national level.

    Sectors are weighted by household heads. Two running sums in income order give each sector's
    total difference from all lower-income sectors, which avoids a pairwise self-join.
    """
    territory_key = ["level", "code"]
    sectors = _read_sector_incomes(spark, staging_dir, "cd_uf").filter(
        all_positive("heads", "income")
    )
    sectors_by_level = sectors.selectExpr(
        "stack(3, 'municipio', cd_municipio, 'uf', cd_uf, 'pais', NULL) AS (level, code)",
        "income",
        "heads",
    )
    incomes = aggregate(
        sectors_by_level,
        [*territory_key, "income"],
        sectors="count(*)",
        heads="sum(heads)",
    )
    incomes = incomes.selectExpr("*", "heads * income AS earnings")
    return aggregate(
        running_sums(incomes, territory_key, ["income"], ["heads", "earnings"]),
        territory_key,
        qtd_setores="sum(sectors)",
        renda_media="sum(earnings) / sum(heads)",
        gini="try_divide(sum(heads * (income * heads_before - earnings_before)) / sum(heads), sum(earnings))",
    )


def missing_income_imputation(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Impute each missing sector income with the mean of the smallest enclosing territory that has income data."""
    level_keys = {
        "bairro": ("cd_municipio", "id_bairro"),
        "regional": REGIONAL_KEY,
        "municipio": MUNICIPALITY_KEY,
    }
    sectors = _read_sector_incomes(spark, staging_dir)
    sectors = materialize(
        sectors.selectExpr("cd_setor", *REGIONAL_KEY, "id_bairro", "income", "heads")
    )
    donors = materialize(
        aggregate(
            sectors.filter(all_positive("income", "heads")),
            [*REGIONAL_KEY, "id_bairro"],
            donors="count(*)",
            earnings="sum(income * heads)",
            heads="sum(heads)",
        )
    )
    agg_exprs = {
        "donors": "sum(donors)",
        "renda_imputada": "sum(earnings) / sum(heads)",
    }
    missing_incomes = with_totals(
        sectors.filter("income IS NULL"), aggregate(donors, [], **agg_exprs)
    )
    for level, key in level_keys.items():
        level_means = aggregate(donors, key, **agg_exprs)
        candidate_expr = (
            f"struct('{level}' AS source_level, donors, renda_imputada) AS {level}"
        )
        missing_incomes = join_lookup(
            missing_incomes, level_means.selectExpr(*key, candidate_expr), key, "left"
        )
    national_fallback = "struct(IF(donors > 0, 'pais', NULL) AS source_level, coalesce(donors, 0) AS donors, renda_imputada)"
    imputed = missing_incomes.selectExpr(
        "cd_setor",
        "cd_municipio",
        f"coalesce({', '.join(level_keys)}, {national_fallback}) AS nearest",
    )
    return imputed.selectExpr("cd_setor", "cd_municipio", "nearest.*")


def clipped_income_baseline(
    spark: SparkSession, staging_dir: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each municipality's sector income mean and standard deviation after sigma clipping to convergence."""
    incomes = _read_sector_incomes(spark, staging_dir).filter("income > 0")
    return sigma_clip(incomes, "cd_municipio", "income", num_stddevs).selectExpr(
        "cd_municipio",
        "total AS qtd_setores",
        "kept AS kept_sectors",
        "passes AS rounds",
        "mean AS mean_income",
        "stddev AS stddev_income",
    )


def approx_income_quantiles(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Estimate state and national quantiles of sector mean income using mergeable sketches."""
    sectors = _read_sector_incomes(spark, staging_dir, "cd_uf").filter("income > 0")
    sectors_by_level = sectors.selectExpr(
        "stack(2, 'uf', cd_uf, 'pais', NULL) AS (level, cd_uf)", "income"
    )
    fractions = ", ".join(f"{percent / 100}D" for percent in QUANTILE_PERCENTS)
    quantiles = aggregate(
        sectors_by_level,
        ["level", "cd_uf"],
        qtd_setores="count(*)",
        incomes=f"percentile_approx(income, array({fractions}), {QUANTILE_ACCURACY})",
    )
    exploded = quantiles.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(str, QUANTILE_PERCENTS))})) AS (place, percent)",
    )
    return exploded.selectExpr(
        "level", "cd_uf", "percent", "qtd_setores", "incomes[place] AS income"
    )
