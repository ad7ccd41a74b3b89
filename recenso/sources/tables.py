"""Read and write Parquet tables stored at `<folder>/<name>.parquet` as a single file or a folder of parts."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import Source, Table, get_required_columns
from recenso.functions.text import quote_identifier
from recenso.session import run_concurrently
from recenso.sources.files import exists, escape_glob, move, scratch_folder

REPLACED_FOLDER = "_replaced"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def text_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{quote_identifier(column)} string" for column in columns)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing `schema` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(escape_glob(table_path(folder, name)))


def read_source(
    spark: SparkSession, folder: str, source: Source, codes: Sequence[str] | None = None
) -> DataFrame:
    """Read the model's required columns, or the given `codes`, from a staging table, renaming the key to `cd_setor`.

    Raises an error instead of returning nulls if a column is missing or the folder has no data files.
    """
    columns = (
        get_required_columns(source)
        if codes is None
        else [source.key, *dict.fromkeys(codes)]
    )
    df = read_table(spark, folder, source.table)
    available_columns = {column.lower() for column in df.columns}
    if missing := [
        f"{source.table}.{column}"
        for column in columns
        if column.lower() not in available_columns
    ]:
        raise ValueError(
            f"The staging tables in {folder} lack columns: {', '.join(missing)}"
        )
    return df.selectExpr(
        *(f"string({quote_identifier(column)})" for column in columns)
    ).toDF("cd_setor", *columns[1:])


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream, processing existing files first and then new files as they arrive."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # The braces turn the path into a glob, so the stream accepts a single file as well as a folder.
    return reader.parquet(f"{escape_glob(folder)}/{{{name}.parquet}}")


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table, overwriting any existing version, and return a DataFrame over the written files."""
    rows.write.parquet(
        table_path(folder, name), mode="overwrite", partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(table_path(folder, name))
    )


def replace_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build tables in a temporary folder and swap them in only after every write succeeds.

    Previous versions are backed up under `REPLACED_FOLDER`, by swap timestamp. Returns the newly stored tables.
    """

    def write(name: str, temp_folder: str) -> str:
        return write_table(builders[name](), temp_folder, name).schema.toDDL()

    with scratch_folder(spark, folder) as temp_folder:
        schemas = run_concurrently(
            spark, [partial(write, name, temp_folder) for name in builders]
        )
        backup_folder = (
            f"{folder}/{REPLACED_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
        for name in builders:
            if exists(spark, table_path(folder, name)):
                move(spark, table_path(folder, name), table_path(backup_folder, name))
        # A crash mid-swap leaves tables missing, which fails reads, but never a mix of old and new versions.
        for name in builders:
            move(spark, table_path(temp_folder, name), table_path(folder, name))
    return {
        name: read_table(spark, folder, name, schema)
        for name, schema in zip(builders, schemas)
    }


def as_declared(rows: DataFrame, table: Table) -> DataFrame:
    """Conform `rows` to the model table's declared column names, order and types."""
    return rows.selectExpr(
        *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in table.columns)
    )
