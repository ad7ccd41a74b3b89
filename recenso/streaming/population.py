"""Streaming population totals, updated as sectors report."""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import DEMOGRAPHY, get_required_columns
from recenso.functions.text import is_non_empty
from recenso.model.census import Census
from recenso.model.indicators import parse_measures
from recenso.model.territory import REGIONAL_KEY
from recenso.operators.grouping import aggregate, deduplicate_and_flag_conflicts
from recenso.operators.joins import join_lookup, broadcast_if_small
from recenso.session import materialize, new_output_path
from recenso.sources.batches import KeyedTable
from recenso.sources.tables import stream_table, text_schema
from recenso.streaming.runner import FILES_PER_BATCH, maintain_summary

_REGIONAL_KEY_SCHEMA = "cd_municipio string, cd_regional string"


def population_totals(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of population totals and reporting progress per sub-district."""
    metrics = "qtd_setores bigint, reported_sectors bigint, conflicting_sectors bigint, pop_total bigint"
    return KeyedTable(
        spark,
        warehouse,
        "population_totals",
        f"{_REGIONAL_KEY_SCHEMA}, {metrics}",
        REGIONAL_KEY,
    )


def stream_population_totals(
    spark: SparkSession,
    staging_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each sub-district's population and count of reported sectors.

    Duplicate rows are ignored. Conflicting rows for a sector remove its population from the total.
    """
    warehouse = warehouse or new_output_path(spark)
    sectors = materialize(
        Census(spark, staging_dir).profile().select("cd_setor", *REGIONAL_KEY)
    )
    sector_counts = materialize(
        aggregate(sectors, REGIONAL_KEY, qtd_setores="count(*)")
    )

    def aggregate_reports(reports: DataFrame) -> DataFrame:
        progress = aggregate(
            reports,
            REGIONAL_KEY,
            reported_sectors="count_if(agreed)",
            conflicting_sectors="count_if(NOT agreed)",
            pop_total="try_sum(pop_total)",
        )
        return join_lookup(progress, sector_counts, REGIONAL_KEY)

    stream = stream_table(
        spark,
        staging_dir,
        DEMOGRAPHY.table,
        text_schema(get_required_columns(DEMOGRAPHY)),
        files_per_batch,
    )
    parsed = parse_measures(stream.filter(is_non_empty("cd_setor")), DEMOGRAPHY)
    schema = (
        f"cd_setor string, {_REGIONAL_KEY_SCHEMA}, agreed boolean, pop_total bigint"
    )
    totals_table = population_totals(spark, warehouse)
    maintain_summary(
        entities=deduplicate_and_flag_conflicts(
            parsed, "cd_setor", "agreed", keep=["pop_total"]
        ),
        locate=lambda reports: sectors.join(broadcast_if_small(reports), "cd_setor"),
        members=KeyedTable(
            spark,
            warehouse,
            "reported_sectors",
            schema,
            ["cd_setor"],
            cluster_by=REGIONAL_KEY,
        ),
        summarise=aggregate_reports,
        summary=totals_table,
        interval=interval,
    )
    return totals_table.read()
