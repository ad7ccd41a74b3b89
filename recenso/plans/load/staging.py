"""Load source files into staging tables with all columns as strings."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenso.catalog import MODEL, SOURCES, Source, get_required_columns
from recenso.operators.grouping import union_all
from recenso.session import run_concurrently, new_output_path
from recenso.sources.source_files import SourceFile, locate_sources, open_source_file
from recenso.sources.tables import replace_tables

# Columns that the model reads from each staging table.
REQUIRED_COLUMNS = {
    source.table: get_required_columns(source)
    for table in MODEL
    for source in table.sources
}
MISSING_COLUMNS_MESSAGE = "The source files lack columns that the model needs"


def staging_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    manifest: Sequence[Source] = SOURCES,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Run a full load of the source files into staging tables, and profile every stored column.

    Returns the row count, non-null count and total string length per column, for reconciling the load
    with its source files. Existing tables are replaced only if every file is read successfully.
    """
    release = open_release(spark, source_dir, manifest, encoding)
    return profile_columns(
        stage_release(spark, release, warehouse or new_output_path(spark))
    )


def open_release(
    spark: SparkSession,
    source_dir: str,
    manifest: Sequence[Source] = SOURCES,
    encoding: str = "UTF-8",
) -> dict[str, SourceFile]:
    """Open the source files in the manifest and return them keyed by staging table name."""
    paths = locate_sources(spark, source_dir, manifest)
    source_files = run_concurrently(
        spark,
        [partial(open_source_file, spark, *item, encoding) for item in paths.items()],
    )
    return {source.table: file for source, file in zip(paths, source_files)}


def stage_release(
    spark: SparkSession, release: Mapping[str, SourceFile], warehouse: str
) -> dict[str, DataFrame]:
    """Replace the staging tables only if every file can be fully read, and return the stored tables."""
    return replace_tables(
        spark, warehouse, {table: file.read for table, file in release.items()}
    )


def find_missing_columns(release: Mapping[str, SourceFile]) -> list[str]:
    """Return the `REQUIRED_COLUMNS` missing from the release's file headers, formatted as `table.column`."""
    return [
        f"{table}.{column}"
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
        if column not in release[table].columns
    ]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count and total length of each string column, scanning each table once."""
    stats_dfs = []
    for name, df in tables.items():
        # Headers may contain any character, so use positional aliases in the SQL expression.
        aliases = [f"c{index}" for index in range(len(df.columns))]
        stats_sql = ", ".join(
            f"array(count({alias}), coalesce(sum(length({alias})), 0))"
            for alias in aliases
        )
        stats_dfs.append(
            df.toDF(*aliases)
            .selectExpr(
                f"'{name}' AS tabela",
                "count(*) AS registros",
                f"array({stats_sql}) AS figures",
            )
            .withColumn("names", F.lit(df.columns))
        )
    column_stats = union_all(stats_dfs).selectExpr(
        "*", "posexplode(names) AS (place, coluna)"
    )
    return column_stats.selectExpr(
        "tabela",
        "coluna",
        "registros",
        "figures[place][0] AS filled_cells",
        "figures[place][1] AS total_chars",
    )
