"""Export a municipality's checks and reports as single files, for tools that can't read a directory of part files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import DEFAULT_MUNICIPALITY, INDICATORS
from recenso.model.census import Census
from recenso.plans.quality import load_checks
from recenso.plans.reports import municipal
from recenso.plans.reports.measures import REPORT_NAME_COLUMNS
from recenso.session import run_concurrently, materialize, new_output_path
from recenso.sources.exports import Export, read_cells


def named_report_files(
    spark: SparkSession,
    staging_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the three checks and five reports as eight named CSV files, and read all their records back.

    Files in `checks` and `queries` under `output_dir` are overwritten, even if the model violates a
    constraint. `line_no` is 0 for a header, and `sort_value` is the numeric value of a report's first sort column.
    """
    output_dir, parts_dir = output_dir or new_output_path(spark), new_output_path(spark)
    profile = materialize(
        Census(spark, staging_dir, municipality).profile(
            *INDICATORS, names=REPORT_NAME_COLUMNS
        )
    )

    def write_report(export: Export) -> DataFrame:
        return export.write(municipal.build_report(export, profile), parts_dir)

    missing_data_export = load_checks.MISSING_DATA_EXPORT
    check_writers = {
        load_checks.MODEL_COUNTS_EXPORT: partial(
            load_checks.model_row_counts, spark, staging_dir, municipality, parts_dir
        ),
        load_checks.STAGING_COUNTS_EXPORT: partial(
            load_checks.staging_row_counts, spark, staging_dir, parts_dir
        ),
        missing_data_export: partial(
            missing_data_export.write,
            load_checks.find_missing_indicators(profile),
            parts_dir,
        ),
    }
    writers = check_writers | {
        export: partial(write_report, export) for export in municipal.REPORTS
    }
    export_dfs = dict(zip(writers, run_concurrently(spark, writers.values())))
    target_dirs = {
        export: f"{output_dir}/{'checks' if export in check_writers else 'queries'}"
        for export in writers
    }
    files = run_concurrently(
        spark,
        [
            partial(export.join_parts, spark, parts_dir, target_dir)
            for export, target_dir in target_dirs.items()
        ],
    )

    sort_cases_sql = " ".join(
        f"WHEN '{export.path('queries')}' THEN cells[{export_dfs[export].columns.index(export.order[0].split()[0])}]"
        for export in municipal.REPORTS
    )
    records = read_cells(spark, files).selectExpr(
        "substring_index(file, '/', -2) AS path", "line_no", "cells"
    )
    return records.selectExpr(
        "*", f"try_cast(CASE path {sort_cases_sql} END AS double) AS sort_value"
    )
