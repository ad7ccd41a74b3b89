"""Streaming aggregations over the income revision feed."""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import HOUSEHOLD_HEADS, INCOME, MEAN_INCOME
from recenso.functions.arithmetic import all_positive, weighted_mean
from recenso.model.census import Census
from recenso.operators.grouping import aggregate, latest_per_key
from recenso.operators.joins import join_lookup, broadcast_if_small
from recenso.session import materialize, new_output_path
from recenso.sources.batches import TOMBSTONE_COLUMN, KeyedTable
from recenso.sources.revisions import (
    PUBLICATION_ORDER,
    REVISION_SCHEMA,
    REVISIONS_TABLE,
    parse_revisions,
)
from recenso.sources.tables import stream_table
from recenso.streaming.runner import FILES_PER_BATCH, maintain_summary

UNKNOWN_STATE = "SEM_UF"
LATE_AFTER_HOURS = 24

_HOUR_MICROS = 3600 * 10**6
_NEIGHBOURHOOD_KEY = ("cd_municipio", "id_bairro")


def neighbourhood_income(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of current mean income per neighbourhood."""
    schema = "cd_municipio string, id_bairro string, qtd_setores bigint, revised_sectors bigint, renda_media double"
    return KeyedTable(
        spark, warehouse, "neighbourhood_income", schema, _NEIGHBOURHOOD_KEY
    )


def revision_activity(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of revision counts per day and state."""
    schema = "day date, cd_uf string, revisions bigint, deletes bigint, sectors bigint, late_revisions bigint"
    return KeyedTable(spark, warehouse, "revision_activity", schema, ["day", "cd_uf"])


def _mean_incomes(sectors: DataFrame) -> DataFrame:
    has_income = f"NOT withdrawn AND {all_positive(HOUSEHOLD_HEADS, MEAN_INCOME)}"
    return aggregate(
        sectors,
        _NEIGHBOURHOOD_KEY,
        qtd_setores=f"count_if({has_income})",
        revised_sectors=f"count_if({has_income} AND revised)",
        renda_media=weighted_mean(
            MEAN_INCOME, f"IF({has_income}, {HOUSEHOLD_HEADS}, NULL)"
        ),
    ).selectExpr("*", f"qtd_setores = 0 AS {TOMBSTONE_COLUMN}")


def stream_current_income(
    spark: SparkSession,
    staging_dir: str,
    revision_dir: str | None = None,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update mean income per neighbourhood from the census baseline, handling out-of-order revisions.

    A neighbourhood is deleted once its last sector income is withdrawn. Only the first run reads the census.
    """
    warehouse = warehouse or new_output_path(spark)
    schema = (
        "cd_setor string, cd_municipio string, id_bairro string, revised boolean, withdrawn boolean, "
        f"{HOUSEHOLD_HEADS} double, {MEAN_INCOME} double"
    )
    sector_table = KeyedTable(
        spark,
        warehouse,
        "sector_income",
        schema,
        ["cd_setor"],
        cluster_by=_NEIGHBOURHOOD_KEY,
    )
    income_table = neighbourhood_income(spark, warehouse)
    if not sector_table.exists():
        profile = Census(spark, staging_dir).profile(INCOME)
        sector_table.merge(
            profile.selectExpr("*", "false AS revised", "false AS withdrawn")
        )
    baseline = sector_table.read(as_of=0)
    income_table.merge(_mean_incomes(baseline), 0)
    neighbourhood_lookup = baseline.selectExpr(
        "cd_setor", *_NEIGHBOURHOOD_KEY, "true AS revised"
    )

    stream = stream_table(
        spark,
        revision_dir or staging_dir,
        REVISIONS_TABLE,
        REVISION_SCHEMA,
        files_per_batch,
    )
    revisions = parse_revisions(stream).select(
        "cd_setor", *PUBLICATION_ORDER, "withdrawn", HOUSEHOLD_HEADS, MEAN_INCOME
    )
    maintain_summary(
        entities=latest_per_key(revisions, ["cd_setor"], PUBLICATION_ORDER),
        locate=lambda latest_revisions: neighbourhood_lookup.join(
            broadcast_if_small(latest_revisions), "cd_setor"
        ),
        members=sector_table,
        summarise=_mean_incomes,
        summary=income_table,
        interval=interval,
    )
    return income_table.read()


def _daily_activity(revisions: DataFrame) -> DataFrame:
    return aggregate(
        revisions,
        ["day", "cd_uf"],
        revisions="count(*)",
        deletes="count_if(is_delete)",
        sectors="count(DISTINCT cd_setor)",
        late_revisions="count_if(is_late)",
    )


def stream_revision_activity(
    spark: SparkSession,
    staging_dir: str,
    revision_dir: str | None = None,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain counts of revisions, deletes, affected sectors and late arrivals per UTC publication date and state."""
    warehouse = warehouse or new_output_path(spark)
    state_lookup = materialize(
        Census(spark, staging_dir).profile(names=["cd_uf"]).select("cd_setor", "cd_uf")
    )
    stream = stream_table(
        spark,
        revision_dir or staging_dir,
        REVISIONS_TABLE,
        REVISION_SCHEMA,
        files_per_batch,
    )
    # Use epoch arithmetic so results don't depend on the session time zone or daylight saving time.
    revisions = stream.filter("publicado_em IS NOT NULL").selectExpr(
        "id_revisao",
        "cd_setor",
        f"date_from_unix_date(int(floor(unix_seconds(publicado_em) / {24 * 3600}))) AS day",
        "operacao <=> 'delete' AS is_delete",
        f"unix_micros(recebido_em) - unix_micros(publicado_em) > {LATE_AFTER_HOURS * _HOUR_MICROS} AS is_late",
    )
    schema = "id_revisao bigint, day date, cd_uf string, cd_setor string, is_delete boolean, is_late boolean"
    activity_table = revision_activity(spark, warehouse)
    seen_table = KeyedTable(
        spark,
        warehouse,
        "seen_revisions",
        schema,
        ["id_revisao"],
        cluster_by=activity_table.key,
    )

    def deduplicate_and_enrich(batch: DataFrame) -> DataFrame:
        """Return new revisions with `cd_uf`. Deduplicating against the stored table keeps the stream stateless."""
        batch = batch.distinct()
        seen_ids = seen_table.read(groups=batch.select("day").distinct()).select(
            "id_revisao"
        )
        batch_lookup = join_lookup(
            state_lookup,
            broadcast_if_small(batch.select("cd_setor")),
            ["cd_setor"],
            "left_semi",
        )
        new_revisions = batch.join(seen_ids, "id_revisao", "left_anti")
        return join_lookup(new_revisions, batch_lookup, ["cd_setor"], "left").fillna(
            UNKNOWN_STATE, "cd_uf"
        )

    maintain_summary(
        entities=revisions,
        locate=deduplicate_and_enrich,
        members=seen_table,
        summarise=_daily_activity,
        summary=activity_table,
        interval=interval,
    )
    return activity_table.read()
