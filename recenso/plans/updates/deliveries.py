"""Ingest re-issued source files: validate them, parse them and merge them into staging.

An invalid delivery never blocks the others. Every job here exports the same rejected deliveries report.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import PLAIN_CSV, SOURCES, ZIPPED_CSV, Source
from recenso.functions.text import blank_to_null, quote_identifier, quote_literal
from recenso.operators.grouping import aggregate, latest_per_key, union_all
from recenso.operators.joins import KeyBloomFilter, join_lookup
from recenso.session import run_concurrently, materialize, new_output_path
from recenso.sources.batches import AppendTable
from recenso.sources.deliveries import (
    parse_delivery_cells,
    parse_delivery_records,
    inspect_deliveries,
    read_deliveries,
    delivery_statuses,
)
from recenso.sources.exports import Export
from recenso.sources.files import qualify_path
from recenso.sources.tables import read_table, write_table

REJECTED_EXPORT = Export("rejected_deliveries", ("id_entrega",))
_STATUS_COLUMNS = (
    "id_entrega",
    "tabela",
    "status",
    "member",
    "candidates",
    "registros",
)


def accepted_deliveries_table(spark: SparkSession, warehouse: str) -> AppendTable:
    """Return the table of extracted CSV files that passed intake, stored as `csv` blocks ordered by `block_no`."""
    metadata_schema = "id_entrega bigint, tabela string, arquivo string, member string, registros bigint"
    return AppendTable(
        spark,
        warehouse,
        "accepted_deliveries",
        f"{metadata_schema}, block_no int, csv binary",
    )


def export_rejected(inspected: DataFrame, output_dir: str | None) -> None:
    """Export deliveries whose status isn't 'ok', listing any CSV files found in the archive instead of the expected one."""
    rejected_df = (
        delivery_statuses(inspected)
        .filter("status <> 'ok'")
        .selectExpr(
            "id_entrega",
            "tabela",
            "arquivo",
            "status",
            "member",
            "to_json(candidates) AS candidates",
        )
    )
    REJECTED_EXPORT.write(rejected_df, output_dir)


def delivery_intake(
    spark: SparkSession,
    delivery_dir: str,
    warehouse: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate deliveries, store the accepted CSV files, export the rejections and return each delivery's status.

    Deliveries stored by a previous run are not reprocessed.
    """
    accepted_table = accepted_deliveries_table(
        spark, warehouse or new_output_path(spark)
    )
    ingested_df = delivery_statuses(accepted_table.read())
    pending_df = join_lookup(
        read_deliveries(spark, delivery_dir),
        ingested_df.select("id_entrega"),
        ["id_entrega"],
        "left_anti",
    )
    inspected = inspect_deliveries(pending_df, keep_csv=True)
    accepted_df = inspected.filter("status = 'ok'")
    run_concurrently(
        spark,
        [
            partial(accepted_table.append, accepted_df),
            partial(export_rejected, inspected, output_dir),
        ],
    )
    ingested_status_df = ingested_df.selectExpr(
        "*", "'ok' AS status", "NULL AS candidates"
    )
    return (
        delivery_statuses(inspected)
        .selectExpr(*_STATUS_COLUMNS)
        .unionByName(ingested_status_df.selectExpr(*_STATUS_COLUMNS))
    )


def _scan_deliveries(
    spark: SparkSession,
    delivery_dir: str,
    file_type: str,
    output_dir: str | None,
    *extra_cols: str,
) -> DataFrame:
    deliveries_df = read_deliveries(spark, delivery_dir).filter(f"tipo = '{file_type}'")
    inspected = inspect_deliveries(deliveries_df, has_archives=file_type == ZIPPED_CSV)
    export_rejected(inspected, output_dir)
    return parse_delivery_cells(inspected, *extra_cols)


def csv_text_scan(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every cell of the delivered plain CSV files as a string, regardless of delimiter or schema."""
    return _scan_deliveries(spark, delivery_dir, PLAIN_CSV, output_dir)


def zip_csv_scan(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every cell of the expected CSV in each delivered ZIP archive as a string."""
    return _scan_deliveries(spark, delivery_dir, ZIPPED_CSV, output_dir, "member")


def delivery_merge(
    spark: SparkSession,
    staging_dir: str,
    delivery_dir: str | None = None,
    warehouse: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the deliveries into a copy of the staging tables and return the merge action for each delivered key.

    The latest record for a key replaces all its staged rows. The merged tables are written to `warehouse`,
    which can then be used as a staging directory. The original is not modified, so reruns are safe.
    Staged rows ruled out by a Bloom filter on the delivered keys are copied without a shuffle.
    """
    warehouse = warehouse or new_output_path(spark)
    if qualify_path(spark, warehouse) == qualify_path(spark, staging_dir):
        raise ValueError(
            "The merged tables can't replace the staging tables that they are read from"
        )
    tables = [source.table for source in SOURCES]
    staged_dfs = dict(
        zip(
            tables,
            run_concurrently(
                spark,
                [
                    partial(_read_staged_key_first, spark, staging_dir, source)
                    for source in SOURCES
                ],
            ),
        )
    )
    inspected = inspect_deliveries(read_deliveries(spark, delivery_dir or staging_dir))
    latest_df = materialize(
        _get_latest_records(
            inspected, {table: df.columns for table, df in staged_dfs.items()}
        )
    )

    def write_merged(table: str) -> DataFrame:
        """Write one merged table and return the staged rows that may have been replaced."""
        staged_df = staged_dfs[table]
        updates_df = latest_df.filter(f"tabela = '{table}'")
        join_key = staged_df.columns[0]
        delivered_keys_df = updates_df.selectExpr(f"cd_setor AS {join_key}")
        delivered_df = updates_df.selectExpr(
            *(f"cells[{index}]" for index in range(len(staged_df.columns)))
        )
        bloom_filter = KeyBloomFilter(delivered_keys_df, join_key)
        candidates_df = materialize(bloom_filter.candidates(staged_df, join_key))
        unmatched_df = bloom_filter.others(staged_df, join_key).union(
            join_lookup(
                candidates_df, delivered_keys_df.hint("merge"), [join_key], "left_anti"
            )
        )
        write_table(unmatched_df.union(delivered_df), warehouse, table)
        return candidates_df

    writers = [partial(write_merged, table) for table in tables]
    *candidate_dfs, _ = run_concurrently(
        spark, [*writers, partial(export_rejected, inspected, output_dir)]
    )
    return _diff_against_staged(dict(zip(tables, candidate_dfs)), latest_df)


def _read_staged_key_first(
    spark: SparkSession, staging_dir: str, source: Source
) -> DataFrame:
    df = read_table(spark, staging_dir, source.table)
    return df.select(source.key, *map(quote_identifier, df.drop(source.key).columns))


def _get_latest_records(
    inspected: DataFrame, columns_by_table: dict[str, list[str]]
) -> DataFrame:
    """Return the last record received for each table and key, with `cells` in the table's column order."""
    map_entries = [
        f"'{table}', array({', '.join(map(quote_literal, columns))})"
        for table, columns in columns_by_table.items()
    ]
    columns_expr = f"try_element_at(map({', '.join(map_entries)}), tabela)"
    # Resolve column positions once per file header. A missing column gets index -1, which reads as null.
    files_df = inspected.selectExpr(
        "*", "transform(header, name -> lower(name)) AS names"
    ).selectExpr(
        "*",
        f"transform({columns_expr}, name -> int(array_position(names, lower(name))) - 1) AS places",
    )
    arrival_order = ["recebido_em", "id_entrega", "record_no"]
    aligned_df = parse_delivery_records(
        files_df, "tabela", "recebido_em", "places"
    ).selectExpr(
        "tabela",
        *arrival_order,
        f"transform(places, place -> {blank_to_null('get(cells, place)')}) AS cells",
    )
    latest_df = latest_per_key(
        aligned_df.selectExpr("*", "cells[0] AS cd_setor"),
        ["tabela", "cd_setor"],
        arrival_order,
    )
    # Filtering on the key column would trigger predicate pushdown and split every record a second time.
    return latest_df.filter("cells[0] IS NOT NULL")


def _diff_against_staged(
    staged_dfs: dict[str, DataFrame], latest_df: DataFrame
) -> DataFrame:
    """Classify each key's latest record as inserted, updated or unchanged by comparing it with the staged rows."""
    original_df = union_all(
        df.selectExpr(
            f"'{table}' AS tabela",
            f"{quote_identifier(df.columns[0])} AS cd_setor",
            "bigint(NULL) AS id_entrega",
            f"array({', '.join(blank_to_null(quote_identifier(column)) for column in df.columns)}) AS cells",
            "false AS delivered",
        )
        for table, df in staged_dfs.items()
    )
    versions_df = original_df.unionByName(
        latest_df.selectExpr("*", "true AS delivered").select(*original_df.columns)
    )
    diff_df = aggregate(
        versions_df,
        ["tabela", "cd_setor"],
        id_entrega="max(id_entrega)",
        replaced_rows="count(*) - 1",
        action="IF(count(*) = 1, 'inserted', IF(min(cells) = max(cells), 'unchanged', 'updated'))",
        delivered="any(delivered)",
    )
    return diff_df.filter("delivered").drop("delivered")
