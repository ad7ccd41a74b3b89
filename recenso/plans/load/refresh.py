"""End-to-end refresh jobs for one municipality or the whole country.

A refresh overwrites every output and does not depend on previous runs, so a failed or interrupted
job can be recovered by rerunning it.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import DEFAULT_MUNICIPALITY, INDICATORS, MODEL, SOURCES
from recenso.model.census import Census, filter_valid_sectors
from recenso.model.municipal import (
    MunicipalModel,
    all_audits_passed,
    read_model,
    build_sector_profile,
)
from recenso.model.territory import NAME_COLUMNS
from recenso.operators.grouping import (
    ROW_COUNTS_SCHEMA,
    aggregate,
    count_table_rows,
    union_all,
)
from recenso.plans.load.national import (
    PROFILE_TABLE,
    quarantine_rejected_rows,
    write_profile,
)
from recenso.plans.load.staging import (
    MISSING_COLUMNS_MESSAGE,
    REQUIRED_COLUMNS,
    profile_columns,
    find_missing_columns,
    open_release,
    stage_release,
)
from recenso.plans.quality.load_checks import (
    MISSING_DATA_EXPORT,
    MODEL_COUNTS_EXPORT,
    STAGING_COUNTS_EXPORT,
    find_missing_indicators,
)
from recenso.plans.reports import municipal, national
from recenso.session import (
    run_concurrently,
    materialize,
    new_output_path,
    summary_frame,
)
from recenso.sources.exports import Export
from recenso.sources.files import exists
from recenso.sources.tables import read_table, table_path, text_schema, write_table

log = logging.getLogger(__name__)

# Outputs of a municipal refresh, by layer. The last two layers are subdirectories of the output directory.
OUTPUTS = {
    "staging": [source.table for source in SOURCES],
    "model": [table.name for table in MODEL],
    "checks": [
        MODEL_COUNTS_EXPORT.name,
        STAGING_COUNTS_EXPORT.name,
        MISSING_DATA_EXPORT.name,
    ],
    "queries": [export.name for export in municipal.REPORTS],
}


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Rebuild one municipality from the seven source files: staging, model, checks and reports.

    Returns the row count read back from each output. A constraint violation stops the run after
    staging: the existing model and exports are left unchanged, and their returned counts are null.
    """
    warehouse, output_dir = warehouse or new_output_path(
        spark
    ), output_dir or new_output_path(spark)
    release = open_release(spark, source_dir, encoding=encoding)
    if missing_columns := find_missing_columns(release):
        raise ValueError(f"{MISSING_COLUMNS_MESSAGE}: {', '.join(missing_columns)}")
    staging_tables = stage_release(spark, release, warehouse)

    def load_model() -> bool:
        return all_audits_passed(
            MunicipalModel(spark, warehouse, municipality).load(MODEL, warehouse)
        )

    row_counts, model_loaded = run_concurrently(
        spark, [partial(_collect_row_counts, staging_tables), load_model]
    )
    if model_loaded:
        row_counts |= _export_municipality(
            spark, row_counts, read_model(spark, warehouse), output_dir
        )
    rows = [
        (layer, name, row_counts.get(name))
        for layer, output_names in OUTPUTS.items()
        for name in output_names
    ]
    return summary_frame(spark, rows, "layer string, product string, registros bigint")


def guarded_reload(
    spark: SparkSession,
    source_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    warehouse: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Reload staging and the model from a new release of the source files, if it passes validation.

    A missing or unreadable file raises, and a release with missing required columns is not `accepted`;
    in both cases the stored tables are unchanged. Returns one row per required column with its
    `present` flag, its current non-null count in staging, and the stored model's total row count.
    """
    warehouse = warehouse or new_output_path(spark)
    release = open_release(spark, source_dir, encoding=encoding)
    if missing_columns := find_missing_columns(release):
        log.error("%s: %s", MISSING_COLUMNS_MESSAGE, ", ".join(missing_columns))
    else:
        stage_release(spark, release, warehouse)
        MunicipalModel(spark, warehouse, municipality).load(MODEL, warehouse)

    def read_existing_tables(schemas: Mapping[str, str]) -> dict[str, DataFrame]:
        existing_names = [
            name for name in schemas if exists(spark, table_path(warehouse, name))
        ]
        return {
            name: read_table(spark, warehouse, name, schemas[name])
            for name in existing_names
        }

    staging_tables = read_existing_tables(
        {table: text_schema(columns) for table, columns in REQUIRED_COLUMNS.items()}
    )
    model_tables = read_existing_tables({table.name: table.schema for table in MODEL})
    non_null_counts = (
        {
            (row.tabela, row.coluna): row.filled_cells
            for row in profile_columns(staging_tables).collect()
        }
        if staging_tables
        else {}
    )
    model_row_count = (
        sum(_collect_row_counts(model_tables).values()) if model_tables else None
    )
    rows = [
        (
            table,
            column,
            f"{table}.{column}" not in missing_columns,
            not missing_columns,
            non_null_counts.get((table, column)),
            model_row_count,
        )
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    schema = "tabela string, coluna string, present boolean, accepted boolean, stored_cells bigint, model_rows bigint"
    return summary_frame(spark, rows, schema)


def _collect_row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    return dict(count_table_rows(tables).collect())


def _export_municipality(
    spark: SparkSession,
    staging_counts: Mapping[str, int],
    model_tables: Mapping[str, DataFrame],
    output_dir: str,
) -> dict[str, int]:
    """Write the checks and reports, and return the row counts read back from each export and model table."""
    model_counts, profile = run_concurrently(
        spark,
        [
            partial(_collect_row_counts, model_tables),
            lambda: materialize(build_sector_profile(model_tables)),
        ],
    )

    def build_counts_df(row_counts: Mapping[str, int]) -> DataFrame:
        return summary_frame(
            spark, list(row_counts.items()), ROW_COUNTS_SCHEMA
        ).coalesce(1)

    def write_and_count(export: Export, compute: Callable[[], DataFrame]) -> int:
        layer = "queries" if export in municipal.REPORTS else "checks"
        return _write_export(export, compute, f"{output_dir}/{layer}").count()

    builders = {
        export: partial(municipal.build_report, export, profile)
        for export in municipal.REPORTS
    } | {
        MODEL_COUNTS_EXPORT: partial(build_counts_df, model_counts),
        STAGING_COUNTS_EXPORT: partial(build_counts_df, staging_counts),
        MISSING_DATA_EXPORT: partial(find_missing_indicators, profile),
    }
    export_counts = run_concurrently(
        spark, [partial(write_and_count, *item) for item in builders.items()]
    )
    return model_counts | {
        export.name: row_count for export, row_count in zip(builders, export_counts)
    }


def _write_export(
    export: Export, compute: Callable[[], DataFrame], folder: str
) -> DataFrame:
    """Write an export and return a DataFrame read back from the written files."""
    df = export.write(compute(), folder)
    return export.read(df.sparkSession, folder, df.schema)


def national_refresh(
    spark: SparkSession,
    staging_dir: str,
    warehouse: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the national sector profile, the quarantine tables and the five reports from staging.

    Returns the row count per municipality for the stored profile and for each report.
    """
    warehouse, output_dir = warehouse or new_output_path(
        spark
    ), output_dir or new_output_path(spark)
    census = Census(spark, staging_dir)
    assessed_df = materialize(census.assessed(*INDICATORS))

    def write_quarantine() -> DataFrame:
        return write_table(
            quarantine_rejected_rows(census, assessed_df, warehouse),
            warehouse,
            "model_quarantine",
        )

    def write_profile_and_reports() -> dict[str, DataFrame]:
        profile = write_profile(
            census.with_names(
                filter_valid_sectors(assessed_df, INDICATORS), NAME_COLUMNS
            ),
            warehouse,
        )
        writers = {
            export.name: partial(
                _write_export, export, partial(build_report, profile), output_dir
            )
            for export, build_report in national.REPORTS.items()
        }
        return {
            PROFILE_TABLE: profile,
            **dict(zip(writers, run_concurrently(spark, writers.values()))),
        }

    outputs, _ = run_concurrently(spark, [write_profile_and_reports, write_quarantine])
    combined_df = union_all(
        df.selectExpr("cd_municipio", f"'{name}' AS product")
        for name, df in outputs.items()
    )
    return aggregate(combined_df, ["cd_municipio", "product"], registros="count(*)")
