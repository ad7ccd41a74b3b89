"""Reports for a single municipality. Each job writes its export and returns the same rows in the same order."""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import (
    DEFAULT_MUNICIPALITY,
    INCOME,
    LITERACY,
    POPULATION,
    SANITATION,
)
from recenso.model.census import Census
from recenso.operators.ordered import sort_columns
from recenso.plans.reports import measures
from recenso.plans.reports.measures import REPORT_NAME_COLUMNS
from recenso.sources.exports import Export

POPULATION_EXPORT = Export("populacao_por_regional", ("pop_total DESC", "nm_regional"))
DENSITY_EXPORT = Export("bairros_maior_densidade", measures.DENSITY_SORT_ORDER)
INEQUALITY_EXPORT = Export(
    "desigualdade_bairros", ("razao_media_mediana DESC", *REPORT_NAME_COLUMNS)
)
SANITATION_EXPORT = Export("saneamento_renda", ("perc_esgoto", *REPORT_NAME_COLUMNS))
VULNERABILITY_EXPORT = Export(
    "vulnerabilidade", ("indice_vulnerabilidade DESC", *REPORT_NAME_COLUMNS)
)


def _top_by_density(
    profile: DataFrame, limit: int = measures.DENSITY_TOP_N
) -> DataFrame:
    return (
        measures.neighbourhood_density(profile)
        .orderBy(*sort_columns(measures.DENSITY_SORT_ORDER))
        .limit(limit)
    )


# Maps each export to the function that builds it from the municipality's profile.
REPORTS = {
    POPULATION_EXPORT: measures.regional_population,
    DENSITY_EXPORT: _top_by_density,
    INEQUALITY_EXPORT: measures.mean_to_median_income,
    SANITATION_EXPORT: measures.sewer_and_income,
    VULNERABILITY_EXPORT: measures.vulnerability_scores,
}


def build_report(export: Export, profile: DataFrame, **options: int) -> DataFrame:
    """Build one of `REPORTS`. Location codes are dropped because municipal reports use names only."""
    return REPORTS[export](profile, **options).drop("cd_municipio", "cd_regional")


def _export_report(
    export: Export, profile: DataFrame, output_dir: str | None, **options: int
) -> DataFrame:
    return export.write(build_report(export, profile, **options), output_dir)


def population_by_regional(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    output_dir: str | None = None,
) -> DataFrame:
    """Report neighbourhood and sector counts, population, area and density per sub-district, most populous first."""
    profile = Census(spark, staging_dir, municipality).profile(
        POPULATION, names=["nm_regional"]
    )
    return _export_report(POPULATION_EXPORT, profile, output_dir)


def densest_neighbourhoods(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    output_dir: str | None = None,
    limit: int = measures.DENSITY_TOP_N,
) -> DataFrame:
    """Report the top `limit` neighbourhoods by population density, breaking ties by name."""
    profile = Census(spark, staging_dir, municipality).profile(
        POPULATION, names=REPORT_NAME_COLUMNS
    )
    return _export_report(DENSITY_EXPORT, profile, output_dir, limit=limit)


def income_inequality(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each neighbourhood's mean-to-median income ratio, highest first. A few high earners raise the ratio."""
    profile = Census(spark, staging_dir, municipality).profile(
        INCOME, names=REPORT_NAME_COLUMNS
    )
    return _export_report(INEQUALITY_EXPORT, profile, output_dir)


def sanitation_vs_income(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    output_dir: str | None = None,
    min_households: int = measures.SANITATION_MIN_HOUSEHOLDS,
) -> DataFrame:
    """Report each neighbourhood's sewer coverage and mean income, lowest coverage first."""
    profile = Census(spark, staging_dir, municipality).profile(
        INCOME, SANITATION, names=REPORT_NAME_COLUMNS
    )
    return _export_report(
        SANITATION_EXPORT, profile, output_dir, min_households=min_households
    )


def vulnerability_index(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    output_dir: str | None = None,
    min_households: int = measures.VULNERABILITY_MIN_HOUSEHOLDS,
) -> DataFrame:
    """Score neighbourhoods on low income, low sewer coverage and illiteracy, equally weighted, most vulnerable first."""
    profile = Census(spark, staging_dir, municipality).profile(
        INCOME, SANITATION, LITERACY, names=REPORT_NAME_COLUMNS
    )
    return _export_report(
        VULNERABILITY_EXPORT, profile, output_dir, min_households=min_households
    )
