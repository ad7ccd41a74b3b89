"""The three data quality checks exported with every load for operator review."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import DEFAULT_MUNICIPALITY, INDICATORS, MODEL, SOURCES
from recenso.model.census import Census
from recenso.model.indicators import presence_flag
from recenso.model.municipal import MunicipalModel
from recenso.operators.constraints import find_rule_violations
from recenso.operators.grouping import count_table_rows
from recenso.session import run_concurrently
from recenso.sources.exports import Export
from recenso.sources.tables import read_table

MODEL_COUNTS_EXPORT = Export("contagem_tabelas", ("tabela",))
STAGING_COUNTS_EXPORT = Export("contagem_staging", ("tabela",))
MISSING_DATA_EXPORT = Export("setores_sem_dados", ("indicador_sem_dados", "cd_setor"))


def model_row_counts(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export row counts for the municipality's eight model tables as built from staging, including invalid rows."""
    model = MunicipalModel(spark, staging_dir, municipality)
    model_dfs = run_concurrently(
        spark, [partial(model.outline, table) for table in MODEL]
    )
    return MODEL_COUNTS_EXPORT.write(
        count_table_rows({table.name: df for table, df in zip(MODEL, model_dfs)}),
        output_dir,
    )


def staging_row_counts(
    spark: SparkSession, staging_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export row counts for the seven national staging tables."""
    staging_dfs = run_concurrently(
        spark,
        [partial(read_table, spark, staging_dir, source.table) for source in SOURCES],
    )
    staging_tables = {source.table: df for source, df in zip(SOURCES, staging_dfs)}
    return STAGING_COUNTS_EXPORT.write(count_table_rows(staging_tables), output_dir)


def sectors_missing_data(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the municipality's sectors missing from an indicator table, with their neighbourhood and sub-district."""
    profile = Census(spark, staging_dir, municipality).profile(
        *INDICATORS, names=["nm_bairro", "nm_regional"]
    )
    return MISSING_DATA_EXPORT.write(find_missing_indicators(profile), output_dir)


def find_missing_indicators(profile: DataFrame) -> DataFrame:
    """Return one row for each sector and indicator table it is missing from. An all-null row counts as present."""
    presence_rules = {table.name: presence_flag(table) for table in INDICATORS}
    return find_rule_violations(
        profile,
        ["cd_setor", "nm_bairro", "nm_regional"],
        presence_rules,
        "indicador_sem_dados",
    )
