"""Reports covering all municipalities. Metrics are computed independently for each municipality."""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import INCOME, LITERACY, POPULATION, SANITATION
from recenso.model.census import Census
from recenso.operators.ordered import top_per_group
from recenso.plans.reports import measures, municipal
from recenso.plans.reports.measures import REPORT_NAME_COLUMNS, NameResolver
from recenso.sources.exports import Export


def _top_by_density(
    profile: DataFrame,
    limit: int = measures.DENSITY_TOP_N,
    naming: NameResolver | None = None,
) -> DataFrame:
    density_df = measures.neighbourhood_density(profile, naming)
    ranked_df = top_per_group(
        density_df, ["cd_municipio"], measures.DENSITY_SORT_ORDER, limit
    )
    return ranked_df.selectExpr(
        "cd_municipio", "ranking", "* EXCEPT (cd_municipio, ranking)"
    )


def _national_export(name: str, municipal_export: Export) -> Export:
    return Export(name, ("cd_municipio", *municipal_export.order))


# Maps each export of a national refresh to the function that builds it from the national profile.
REPORTS = {
    _national_export(
        "national_population_by_regional", municipal.POPULATION_EXPORT
    ): measures.regional_population,
    _national_export(
        "national_densest_neighbourhoods", municipal.DENSITY_EXPORT
    ): _top_by_density,
    _national_export(
        "national_income_inequality", municipal.INEQUALITY_EXPORT
    ): measures.mean_to_median_income,
    _national_export(
        "national_sanitation_vs_income", municipal.SANITATION_EXPORT
    ): measures.sewer_and_income,
    _national_export(
        "national_vulnerability_index", municipal.VULNERABILITY_EXPORT
    ): measures.vulnerability_scores,
}


def national_population_by_regional(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute neighbourhood and sector counts, population, area and density for every municipality's sub-districts."""
    census = Census(spark, staging_dir)
    return measures.regional_population(census.profile(POPULATION), census.with_names)


def national_densest_neighbourhoods(
    spark: SparkSession, staging_dir: str, limit: int = measures.DENSITY_TOP_N
) -> DataFrame:
    """Return each municipality's top `limit` neighbourhoods by population density, ranked from 1."""
    census = Census(spark, staging_dir)
    return _top_by_density(census.profile(POPULATION), limit, census.with_names)


def national_income_inequality(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute the mean-to-median income ratio for every neighbourhood in the country."""
    return measures.mean_to_median_income(
        Census(spark, staging_dir).profile(INCOME, names=REPORT_NAME_COLUMNS)
    )


def national_sanitation_vs_income(
    spark: SparkSession,
    staging_dir: str,
    min_households: int = measures.SANITATION_MIN_HOUSEHOLDS,
) -> DataFrame:
    """Compute sewer coverage and mean income for every neighbourhood with at least `min_households`."""
    census = Census(spark, staging_dir)
    return measures.sewer_and_income(
        census.profile(INCOME, SANITATION), min_households, census.with_names
    )


def national_vulnerability_index(
    spark: SparkSession,
    staging_dir: str,
    min_households: int = measures.VULNERABILITY_MIN_HOUSEHOLDS,
) -> DataFrame:
    """Score every neighbourhood's vulnerability relative to the others in its municipality."""
    census = Census(spark, staging_dir)
    profile = census.profile(INCOME, SANITATION, LITERACY)
    return measures.vulnerability_scores(profile, min_households, census.with_names)
