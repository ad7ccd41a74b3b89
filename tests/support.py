"""Test helpers for inspecting and comparing job results."""

import csv
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recenso.definitions import build_standalone_sql

# Reproduce large-table query plans by disabling shuffle partition coalescing and automatic broadcast joins.
CLUSTER_PLAN_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(query: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in query:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(conn.sql(query))


def run_sql_definition(name: str, input_dir: str) -> pa.Table:
    """Run the named SQL definition against the tables in a directory."""
    return run_sql(build_standalone_sql(name), input_dir)


def collect_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Collect a result as plain tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    ]


def read_export(output_dir: Path, name: str) -> list[list[str]]:
    """Read a CSV export without Spark, returning the header and then the records in part-file name order."""
    parts = []
    for path in sorted(Path(output_dir, f"{name}.csv").glob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file, strict=True)))
    assert all(records[0] == parts[0][0] for records in parts)
    return [parts[0][0], *(record for records in parts for record in records[1:])]


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def capture_stage_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of input (`read`) and shuffle write (`shuffled`) records, populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        float(f"{value:.7g}") if isinstance(value, float) else -math.inf
        for value in row
    ]


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
