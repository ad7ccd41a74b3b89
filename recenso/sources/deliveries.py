"""Read and parse deliveries: reissued source extracts, stored as one CSV file or ZIP archive per row."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from recenso.catalog import PLAIN_CSV, ZIPPED_CSV
from recenso.functions.delimited import (
    decode_utf8,
    detect_delimiter,
    extract_first_record,
    split_cells,
    split_records,
)
from recenso.operators.joins import broadcast_if_small
from recenso.session import materialize
from recenso.sources import archives
from recenso.sources.tables import read_table

DELIVERIES_TABLE = "entregas"
DELIVERY_SCHEMA = "id_entrega bigint, tabela string, arquivo string, tipo string, recebido_em timestamp, conteudo binary"
LARGE_DELIVERY_RECORDS = 10_000

_METADATA_COLUMNS = ("id_entrega", "tabela", "arquivo", "recebido_em")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, folder, DELIVERIES_TABLE, DELIVERY_SCHEMA)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, since unpacking costs far more per byte than reading."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "id_entrega")
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _extract_csv_blocks(deliveries: DataFrame, has_archives: bool) -> DataFrame:
    """Split each delivery's CSV into blocks, or report the error in `failure`."""
    failure_expr = f"""CASE
        WHEN tipo IS NULL OR tipo NOT IN ('{PLAIN_CSV}', '{ZIPPED_CSV}') THEN 'unsupported_kind'
        WHEN conteudo IS NULL OR octet_length(conteudo) = 0 THEN 'empty' END"""
    deliveries = deliveries.selectExpr("*", f"{failure_expr} AS failure")
    if not has_archives:
        block_exprs = [
            "0 AS block_no",
            "true AS is_whole",
            "X'' AS head",
            "conteudo AS csv",
        ]
        return deliveries.selectExpr(
            "*",
            *block_exprs,
            "string(NULL) AS member",
            "CAST(NULL AS array<string>) AS candidates",
        )
    metadata_schema = to_arrow_schema(deliveries.select(*_METADATA_COLUMNS).schema)
    schema = pa.schema(
        [*metadata_schema, *pa.schema(archives.OUTCOME_FIELDS | archives.BLOCK_FIELDS)]
    )
    return deliveries.mapInArrow(
        partial(archives.unpack_deliveries, schema=schema), from_arrow_schema(schema)
    )


def inspect_deliveries(
    deliveries: DataFrame, has_archives: bool = True, keep_csv: bool = False
) -> DataFrame:
    """Unpack each delivery and assign a `status`, without letting a corrupt or huge file block the others.

    The status is the first applicable of 'unsupported_kind', 'empty', 'bad_archive', 'no_csv',
    'no_match' (with `candidates`), 'bad_csv' and 'ok'. `member` is the file selected from an archive.
    An 'ok' delivery includes its `delimiter`, `header` and record count (`registros`).

    Returns one row per block of a few megabytes, with a zero-based `block_no`, the block's `records`,
    its record offset (`records_before`) and, if `keep_csv` is set, its raw bytes (`csv`). Only archives
    need Python workers; pass `has_archives=False` to skip that step.
    """
    parsed = materialize(
        _extract_csv_blocks(deliveries, has_archives)
        .selectExpr("*", f"{decode_utf8('concat(head, csv)')} AS text")
        .selectExpr("*", f"{detect_delimiter('text')} AS delimiter")
        .selectExpr("*", f"{extract_first_record('text', 'delimiter')} AS header_line")
        .selectExpr("*", f"{split_cells('header_line', 'delimiter')} AS header")
        .selectExpr(
            "*", f"{split_records('text', 'delimiter', 'array_size(header)')} AS lines"
        )
        .selectExpr(
            *_METADATA_COLUMNS,
            *(
                "block_no",
                "is_whole",
                "member",
                "candidates",
                "delimiter",
                "header",
                *["csv"] * keep_csv,
            ),
            "coalesce(failure, IF(try_element_at(lines, -1) <> '', 'ok', 'bad_csv')) AS status",
            "array_size(lines) - 1L AS registros",
            "slice(lines, 2, array_size(lines)) AS records",
        )
    )
    # Only the few multi-block deliveries need their statuses aggregated. The most severe status sorts first.
    multi_block_stats = parsed.where("NOT is_whole").selectExpr(
        "id_entrega",
        "block_no",
        "min(status) OVER (PARTITION BY id_entrega) AS gravest",
        "sum(registros) OVER (PARTITION BY id_entrega) AS total",
        "sum(registros) OVER (PARTITION BY id_entrega ORDER BY block_no) - registros AS earlier",
    )
    status_expr = "coalesce(gravest, status)"
    return parsed.join(
        broadcast_if_small(multi_block_stats), ["id_entrega", "block_no"], "left"
    ).selectExpr(
        "* EXCEPT (is_whole, status, member, registros, gravest, total, earlier)",
        f"{status_expr} AS status",
        f"IF({status_expr} = 'bad_archive', NULL, member) AS member",
        f"IF({status_expr} = 'ok', coalesce(total, registros), NULL) AS registros",
        "coalesce(earlier, 0) AS records_before",
    )


def delivery_statuses(inspected: DataFrame) -> DataFrame:
    """Return one status row per delivery."""
    return inspected.where("block_no = 0")


def parse_delivery_records(inspected: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode 'ok' deliveries into data records: `id_entrega`, `extra_columns`, one-based `record_no` and `cells`.

    Records of large deliveries are repartitioned across tasks before being split into cells.
    """
    columns = [
        "id_entrega",
        *extra_columns,
        "delimiter",
        "records_before",
        "posexplode(records) AS (place, record)",
    ]
    small = inspected.where(f"registros <= {LARGE_DELIVERY_RECORDS}").selectExpr(
        *columns
    )
    large = inspected.where(f"registros > {LARGE_DELIVERY_RECORDS}").selectExpr(
        *columns
    )
    return small.union(large.repartition("id_entrega", "place")).selectExpr(
        "id_entrega",
        *extra_columns,
        "records_before + place + 1 AS record_no",
        f"{split_cells('record', 'delimiter')} AS cells",
    )


def parse_delivery_cells(inspected: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode 'ok' deliveries into one row per data cell, with its column name. Empty cells become null."""
    records = parse_delivery_records(inspected, *extra_columns, "header")
    # `cells` is never empty; posexplode_outer stops Spark from splitting the record again to check that.
    return records.selectExpr(
        "*", "posexplode_outer(cells) AS (place, cell)"
    ).selectExpr(
        "id_entrega",
        *extra_columns,
        "record_no",
        "place + 1 AS cell_no",
        "header[place] AS coluna",
        "nullif(cell, '') AS valor",
    )
