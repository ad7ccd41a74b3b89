"""Streaming ingestion of delivered files into landing tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recenso.operators.grouping import aggregate, union_all
from recenso.session import run_concurrently, new_output_path
from recenso.sources.batches import AppendTable
from recenso.sources.deliveries import (
    DELIVERIES_TABLE,
    DELIVERY_SCHEMA,
    parse_delivery_records,
    inspect_deliveries,
    ensure_min_partitions,
    delivery_statuses,
)
from recenso.sources.tables import stream_table
from recenso.streaming.runner import FILES_PER_BATCH, run_batches

_RECORD_SCHEMA = (
    "id_entrega bigint, tabela string, record_no bigint, cells array<string>"
)
_RECEIPT_SCHEMA = "id_entrega bigint, tabela string, arquivo string, recebido_em timestamp, status string, member string"


class LandingTables:
    """Output tables for delivery ingestion. A record's `cells` are in the order of its delivery's `header`."""

    def __init__(self, spark: SparkSession, warehouse: str):
        make_table = partial(AppendTable, spark, warehouse)
        self.records = make_table("landed_records", _RECORD_SCHEMA)
        self.landed = make_table(
            "landed_deliveries", f"{_RECEIPT_SCHEMA}, header array<string>"
        )
        self.failed = make_table(
            "failed_deliveries", f"{_RECEIPT_SCHEMA}, candidates array<string>"
        )


def stream_delivery_ingest(
    spark: SparkSession,
    delivery_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest valid deliveries exactly once, record failed ones, and return counts per table and status."""
    warehouse = warehouse or new_output_path(spark)
    landing = LandingTables(spark, warehouse)

    def ingest_batch(deliveries: DataFrame, batch_number: int) -> None:
        inspected = inspect_deliveries(ensure_min_partitions(deliveries))
        outputs = {
            landing.records: parse_delivery_records(inspected, "tabela"),
            landing.landed: delivery_statuses(inspected).filter("status = 'ok'"),
            landing.failed: delivery_statuses(inspected).filter("status <> 'ok'"),
        }
        run_concurrently(
            spark,
            [partial(table.append, df, batch_number) for table, df in outputs.items()],
        )

    stream = stream_table(
        spark, delivery_dir, DELIVERIES_TABLE, DELIVERY_SCHEMA, files_per_batch
    )
    run_batches(stream, ingest_batch, f"{warehouse}/landing_stream", interval)

    status_dfs = [
        table.read().selectExpr("tabela", "status", "recebido_em", "false AS is_record")
        for table in (landing.landed, landing.failed)
    ]
    records = landing.records.read().selectExpr(
        "tabela", "'ok' AS status", "NULL AS recebido_em", "true AS is_record"
    )
    return aggregate(
        union_all([*status_dfs, records]),
        ["tabela", "status"],
        deliveries="count_if(NOT is_record)",
        registros="count_if(is_record)",
        last_received="max(recebido_em)",
    )
