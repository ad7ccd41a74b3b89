"""Load one municipality's eight model tables from staging, together or individually.

A table that violates a constraint is never written. The single-table jobs still return its rows
so that the violations can be inspected.
"""

from pyspark.sql import DataFrame, SparkSession

from recenso import catalog
from recenso.catalog import DEFAULT_MUNICIPALITY, Table
from recenso.model.municipal import MunicipalModel, all_audits_passed
from recenso.session import new_output_path, summary_frame
from recenso.sources.tables import read_table


def model_load(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
) -> DataFrame:
    """Validate all eight tables and write them only if all pass. Return row and violation counts per table."""
    audits = MunicipalModel(spark, staging_dir, municipality).load(
        catalog.MODEL, warehouse or new_output_path(spark)
    )
    rows = [
        (name, *result, all_audits_passed(audits)) for name, result in audits.items()
    ]
    return summary_frame(
        spark,
        rows,
        "tabela string, registros bigint, violations bigint, written boolean",
    )


def load_table(
    spark: SparkSession,
    staging_dir: str,
    table: Table,
    municipality: str,
    warehouse: str | None,
) -> DataFrame:
    """Validate one table and overwrite it in the warehouse if it passes. Return its rows even if validation fails."""
    warehouse = warehouse or new_output_path(spark)
    model = MunicipalModel(spark, staging_dir, municipality)
    if all_audits_passed(model.load([table], warehouse)):
        return read_table(spark, warehouse, table.name, table.schema)
    return model.rows(table)


def dim_municipio(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the municipality dimension, with name and state."""
    return load_table(spark, staging_dir, catalog.MUNICIPALITY, municipality, warehouse)


def dim_regional(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the sub-district dimension, with an unknown member for rows that have no sub-district."""
    return load_table(spark, staging_dir, catalog.REGIONAL, municipality, warehouse)


def dim_bairro(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the neighbourhood dimension, with one row per neighbourhood and sub-district it overlaps."""
    return load_table(
        spark, staging_dir, catalog.NEIGHBOURHOOD, municipality, warehouse
    )


def dim_setor(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the census sector dimension, with neighbourhood, urban/rural classification and area."""
    return load_table(spark, staging_dir, catalog.SECTOR, municipality, warehouse)


def fact_populacao(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the population fact table: residents per sector by sex and age."""
    return load_table(spark, staging_dir, catalog.POPULATION, municipality, warehouse)


def fact_renda(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the income fact table: income of household heads per sector."""
    return load_table(spark, staging_dir, catalog.INCOME, municipality, warehouse)


def fact_saneamento(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the sanitation fact table: households per sector and, where published, water, sewer and refuse counts."""
    return load_table(spark, staging_dir, catalog.SANITATION, municipality, warehouse)


def fact_alfabetizacao(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the literacy fact table: literate and illiterate residents per sector by age."""
    return load_table(spark, staging_dir, catalog.LITERACY, municipality, warehouse)
