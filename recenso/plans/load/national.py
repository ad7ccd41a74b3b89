"""Build the national model. Invalid rows are quarantined so that a single bad row cannot fail the whole load."""

import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenso.catalog import INDICATORS, SECTOR, Source, Table, get_source_variables
from recenso.functions.parsing import PARSERS
from recenso.functions.text import is_non_empty
from recenso.model.census import Census
from recenso.model.indicators import presence_flag
from recenso.model.territory import NAME_COLUMNS, STAGED_LOCATION_EXPRS
from recenso.operators.grouping import aggregate, union_all
from recenso.operators.joins import KeyBloomFilter, join_lookup
from recenso.session import run_concurrently, materialize, new_output_path
from recenso.sources.exports import Export
from recenso.sources.tables import read_table, write_table

SECTOR_COLUMNS = (
    "cd_setor",
    "cd_uf",
    "nm_uf",
    "cd_municipio",
    "nm_municipio",
    "cd_regional",
    "nm_regional",
    "id_bairro",
    "cd_bairro",
    "nm_bairro",
    "situacao",
    "area_km2",
)
PROFILE_COLUMNS = (
    *SECTOR_COLUMNS,
    *map(presence_flag, INDICATORS),
    *(measure for table in INDICATORS for measure in table.values),
)

PROFILE_TABLE = "sector_profile"
QUARANTINED_ROWS_TABLE = "quarantined_rows"
PROFILE_SHARDS = 16
SECTORS_EXPORT = Export("setores_por_area", ("area_km2 DESC", "cd_setor"))


def national_sectors(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return all valid sectors with their neighbourhood, sub-district, municipality and state."""
    return (
        Census(spark, staging_dir)
        .profile(names=NAME_COLUMNS)
        .selectExpr(*SECTOR_COLUMNS)
    )


def sector_profile(
    spark: SparkSession, staging_dir: str, sector_filter: KeyBloomFilter | None = None
) -> DataFrame:
    """Build the base table for analysis: all valid sectors with their territory columns and typed measures.

    `sector_filter` is an optional Bloom filter on sector codes. Names are still resolved from the unfiltered territory.
    """
    return (
        Census(spark, staging_dir)
        .profile(*INDICATORS, names=NAME_COLUMNS, among=sector_filter)
        .selectExpr(*PROFILE_COLUMNS)
    )


def csv_report_sink(
    spark: SparkSession, staging_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all sectors sorted by area descending, and read the export back with line numbers."""
    output_dir = output_dir or new_output_path(spark)
    name_columns = ["nm_municipio", "nm_regional", "nm_bairro"]
    sectors = (
        Census(spark, staging_dir)
        .profile(names=name_columns)
        .selectExpr("cd_setor", *name_columns, "area_km2")
    )
    SECTORS_EXPORT.write(sectors, output_dir)
    return SECTORS_EXPORT.read_numbered(spark, output_dir, sectors.schema)


def model_quarantine(
    spark: SparkSession, staging_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the sectors rejected from each national model table, and quarantine their source rows."""
    census = Census(spark, staging_dir)
    return quarantine_rejected_rows(
        census, census.assessed(*INDICATORS), warehouse or new_output_path(spark)
    )


def quarantine_rejected_rows(
    census: Census, assessed_df: DataFrame, warehouse: str
) -> DataFrame:
    """Write rejected source rows to the quarantine table, and count the distinct record versions per rejection."""
    reason_exprs = [f"'{SECTOR.name}', fault"] + [
        f"'{table.name}', IF(fault IS NULL AND NOT {presence_flag(table)}, 'conflicting_values', NULL)"
        for table in INDICATORS
    ]
    unpivoted_df = assessed_df.selectExpr(
        "cd_setor",
        f"stack({len(reason_exprs)}, {', '.join(reason_exprs)}) AS (tabela, reason)",
    )
    rejections = materialize(unpivoted_df.filter("reason IS NOT NULL"))
    read_rejected_rows = partial(
        _rejected_rows, census, rejections, KeyBloomFilter(rejections, "cd_setor")
    )
    table_sources = [
        (table, source) for table in (SECTOR, *INDICATORS) for source in table.sources
    ]
    rejected_dfs = run_concurrently(
        census.spark, [partial(read_rejected_rows, *pair) for pair in table_sources]
    )
    quarantined_df = write_table(
        union_all(rejected_dfs), warehouse, QUARANTINED_ROWS_TABLE
    )

    rejection_key = ["tabela", "cd_setor", "reason"]
    versions_per_source = aggregate(
        quarantined_df, [*rejection_key, "source"], versions="count(DISTINCT version)"
    )
    # For a table with two sources, the version count is the product of the per-source counts.
    return aggregate(
        versions_per_source,
        rejection_key,
        versions="IF(count(*) = 1, max(versions), min(versions) * max(versions))",
    )


def _rejected_rows(
    census: Census,
    rejections: DataFrame,
    sieve: KeyBloomFilter,
    table: Table,
    source: Source,
) -> DataFrame:
    """Return the source rows for sectors rejected from `table`, with raw and parsed values as JSON."""
    df = sieve.candidates(
        read_table(census.spark, census.staging_dir, source.table), source.key
    )
    if table == SECTOR:
        df = df.filter(is_non_empty("cd_mun"))
        parse_exprs = STAGED_LOCATION_EXPRS
    else:
        # Add zero to normalize -0.0 to 0.0, so that they count as the same value.
        parse_exprs = [
            f"{PARSERS[variable.type](variable.code)} + 0 AS {variable.name}"
            for variable in get_source_variables(source)
        ]
    df = df.selectExpr("*", "struct(*) AS source_row").withColumnRenamed(
        source.key, "cd_setor"
    )
    return join_lookup(
        df, rejections.filter(f"tabela = '{table.name}'").hint("merge"), ["cd_setor"]
    ).selectExpr(
        "tabela",
        "cd_setor",
        "reason",
        f"'{source.table}' AS source",
        f"to_json(struct({', '.join(parse_exprs)})) AS version",
        "to_json(source_row, map('ignoreNullFields', 'false')) AS source_row",
    )


def write_profile(profile: DataFrame, warehouse: str) -> DataFrame:
    """Write the profile partitioned and sorted so that `read_municipality` can skip most of the data.

    Partitioning by municipality would create thousands of small files. Instead, municipalities are hashed
    into a few partitions and sorted within each file, which enables data skipping on Parquet statistics.
    The write needs no shuffle, so a large municipality is spread across many files.
    """
    sharded_df = profile.selectExpr(
        *PROFILE_COLUMNS,
        f"int(crc32(binary(cd_municipio)) % {PROFILE_SHARDS}) AS shard",
    )
    sorted_df = sharded_df.sortWithinPartitions("shard", "cd_municipio", "cd_setor")
    return write_table(sorted_df, warehouse, PROFILE_TABLE, partition_by="shard").drop(
        "shard"
    )


def read_municipality(
    spark: SparkSession, warehouse: str, municipality: str
) -> DataFrame:
    """Read one municipality's sectors from the profile table."""
    shard = zlib.crc32(municipality.encode()) % PROFILE_SHARDS
    shard_df = read_table(spark, warehouse, PROFILE_TABLE).filter(f"shard = {shard}")
    return shard_df.filter(F.col("cd_municipio") == municipality).drop("shard")
