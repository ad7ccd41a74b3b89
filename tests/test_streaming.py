"""Tests that streaming output is unaffected by micro-batch boundaries, late files and mid-batch failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

import recenso
from recenso.sources.batches import AppendTable
from recenso.streaming.deliveries import LandingTables
from tests.inputs import (
    add_part,
    make_dirty_tables,
    make_delivery,
    timestamp_at_hour,
    make_revision,
    make_sector,
    make_staging_tables,
    write_tables,
)
from tests.support import assert_same_rows, run_sql_definition


@contextmanager
def expect_failure_at_batch(table_name, stop_number):
    """Inject a failure just before batch `stop_number` is written to `table_name` and assert that the stream fails."""
    original_append = AppendTable.append

    def failing_append(table, df, number=None, **options):
        if table.path.endswith(table_name) and number == stop_number:
            raise RuntimeError("simulated stop")
        return original_append(table, df, number, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated stop"
    ):
        patch.setattr(AppendTable, "append", failing_append)
        yield


@pytest.mark.parametrize(
    ("name", "feed", "summary"),
    [
        ("stream_population_totals", "stg_demografia", "population_totals"),
        ("stream_current_income", "renda_revisoes", "neighbourhood_income"),
        ("stream_revision_activity", "renda_revisoes", "revision_activity"),
    ],
)
def test_summary_stream_recovers_from_failure_and_ingests_late_files(
    spark, awkward, tmp_path, name, feed, summary
):
    tables = make_dirty_tables()
    rows = tables[feed]
    input_dir = write_tables(tmp_path, **{**tables, feed: rows[0::3]})
    add_part(input_dir, feed, rows[1::3])

    def run_stream():
        return getattr(recenso, name)(
            spark, input_dir, warehouse=str(tmp_path / "warehouse"), files_per_batch=1
        )

    with expect_failure_at_batch(summary, 2):
        run_stream()
    add_part(input_dir, feed, rows[2::3] + rows[:50])
    os.utime(max(Path(input_dir, f"{feed}.parquet").iterdir()), (10**9, 10**9))
    assert_same_rows(run_stream(), run_sql_definition(name, awkward))


def test_neighbourhood_is_deleted_when_no_income_remains_and_restored_by_newer_upsert(
    spark, tmp_path
):
    staging_tables = make_staging_tables(
        [make_sector("S1", responsaveis_domicilio=10, renda_media_responsavel=100)]
    )
    input_dir = write_tables(
        tmp_path, **staging_tables, renda_revisoes=[make_revision(1, "S1", 5)]
    )

    def run_stream():
        return recenso.stream_current_income(
            spark, input_dir, warehouse=str(tmp_path / "warehouse"), files_per_batch=1
        )

    add_part(input_dir, "renda_revisoes", [make_revision(2, "S1", 4, 400)])
    assert run_stream().collect() == []
    add_part(input_dir, "renda_revisoes", [make_revision(0, "S1", 6, 600)])
    assert_same_rows(run_stream(), [("3106200", "B1|R1", 1, 1, 600.0)])


def test_activity_dates_and_lateness_ignore_session_time_zone(
    spark, configure, tmp_path
):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    revisions = [
        make_revision(1, "S1", 0.5, recebido_em=timestamp_at_hour(24.5)),
        make_revision(2, "S1", 23.5, 1, recebido_em=timestamp_at_hour(47.5001)),
    ]
    result = recenso.stream_revision_activity(
        spark, write_tables(tmp_path, renda_revisoes=revisions)
    )
    assert_same_rows(result, [(date(2025, 1, 1), "SEM_UF", 2, 1, 1, 1)])


def test_records_are_ingested_exactly_once_when_batch_is_replayed(spark, tmp_path):
    content = b"cd_setor;v00001\nS1;\n"
    warehouse = str(tmp_path / "warehouse")
    input_dir = write_tables(
        tmp_path, entregas=[make_delivery(1, content), make_delivery(2, b"")]
    )
    add_part(
        input_dir,
        "entregas",
        [make_delivery(3, content), make_delivery(4, b"cd_setor\n")],
    )
    with expect_failure_at_batch("failed_deliveries", 1):
        recenso.stream_delivery_ingest(spark, input_dir, warehouse, files_per_batch=1)
    result = recenso.stream_delivery_ingest(
        spark, input_dir, warehouse, files_per_batch=1
    )
    assert_same_rows(
        result.drop("tabela"),
        [("ok", 3, 2, timestamp_at_hour(4)), ("empty", 1, 0, timestamp_at_hour(2))],
    )
    assert_same_rows(
        LandingTables(spark, warehouse).records.read().drop("tabela"),
        [(1, 1, ["S1", ""]), (3, 1, ["S1", ""])],
    )


def test_stream_with_trigger_interval_polls_until_stopped(spark, tmp_path):
    input_dir = write_tables(tmp_path, entregas=[make_delivery(1, b"")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            recenso.stream_delivery_ingest,
            spark,
            input_dir,
            interval="100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                add_part(tmp_path / "arriving", "entregas", [make_delivery(2, b"")])
                next(tmp_path.glob("arriving/*/*")).rename(
                    tmp_path / "entregas.parquet" / "later.parquet"
                )
                # Call twice: the first call may return after a poll that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert future.result().first().deliveries == 2
