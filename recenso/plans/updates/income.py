"""Apply income revisions to the current income table, its history and the downstream vulnerability report.

Revisions are read from `revision_dir`, which defaults to the staging directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenso.catalog import (
    HOUSEHOLD_HEADS,
    HOUSEHOLDS,
    INCOME,
    LITERACY,
    MEAN_INCOME,
    SANITATION,
)
from recenso.model.census import Census
from recenso.operators.grouping import aggregate, latest_per_key
from recenso.operators.joins import join_lookup, broadcast_if_small, left_join_tables
from recenso.operators.ordered import running_sums
from recenso.plans.reports.measures import (
    NEIGHBOURHOOD_KEY,
    REPORT_NAME_COLUMNS,
    VULNERABILITY_INPUTS,
    vulnerability_scores,
)
from recenso.session import run_concurrently, materialize, new_output_path
from recenso.sources.batches import KeyedTable
from recenso.sources.revisions import (
    MALFORMED_REASON_EXPR,
    PUBLICATION_ORDER,
    REVISION_SCHEMA,
    read_revisions,
    parse_revisions,
)
from recenso.sources.tables import write_table

# End of the first quarter in which revisions were published.
FIRST_QUARTER_END = "2025-04-01T00:00:00Z"


def income_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of each sector's latest income. Withdrawals remain as tombstones so older upserts can't undo them."""
    schema = (
        f"{INCOME.schema}, id_revisao bigint, publicado_em timestamp, withdrawn boolean"
    )
    return KeyedTable(spark, warehouse, "current_income", schema, ["cd_setor"])


def rejected_revisions_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of rejected revisions, stored verbatim with their rejection `reason`."""
    return KeyedTable(
        spark,
        warehouse,
        "rejected_revisions",
        f"{REVISION_SCHEMA}, reason string",
        ["id_revisao"],
    )


def vulnerability_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the national vulnerability report table. Batch 0 is the baseline before any revisions."""
    schema = (
        "cd_municipio string, cd_regional string, nm_regional string, nm_bairro string, "
        "renda_media double, perc_esgoto double, perc_analfabetismo double, indice_vulnerabilidade double"
    )
    return KeyedTable(
        spark,
        warehouse,
        "current_vulnerability",
        schema,
        NEIGHBOURHOOD_KEY,
        ["cd_municipio"],
    )


def vulnerability_inputs_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of vulnerability inputs per valid sector, with income from the latest applied revision."""
    schema = (
        "cd_setor string, cd_municipio string, cd_regional string, nm_regional string, nm_bairro string, "
        f"{HOUSEHOLD_HEADS} double, {MEAN_INCOME} double, {HOUSEHOLDS} bigint, esgoto_rede_geral bigint, "
        "has_alfabetizacao boolean, alf_15mais_sabe_ler bigint, alf_15mais_nao_sabe_ler bigint, "
        "publicado_em timestamp, id_revisao bigint"
    )
    return KeyedTable(
        spark, warehouse, "vulnerability_inputs", schema, ["cd_setor"], ["cd_municipio"]
    )


def _census_income(census: Census) -> DataFrame:
    """Return every valid sector's census income in the revision schema. `has_renda` flags sectors with an income row."""
    revision_defaults = [
        "bigint(NULL) AS id_revisao",
        "timestamp(NULL) AS publicado_em",
        "false AS withdrawn",
    ]
    return census.profile(INCOME).selectExpr(
        "cd_setor", "has_renda", *INCOME.values, *revision_defaults
    )


def income_revision_upsert(
    spark: SparkSession,
    staging_dir: str,
    revision_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert a batch of revisions into the national income table and return its current rows.

    The first run seeds the table from the census. Batches can be replayed or arrive out of order.
    """
    warehouse = warehouse or new_output_path(spark)
    table = income_table(spark, warehouse)
    revisions_df = read_revisions(spark, revision_dir or staging_dir)
    census = Census(spark, staging_dir)
    is_initial_load = not table.exists()
    sectors_df = materialize(
        _census_income(census)
        if is_initial_load
        else census.profile().select("cd_setor")
    )
    valid_sectors_df = sectors_df.selectExpr("cd_setor", "true AS is_valid")

    def upsert_revisions() -> None:
        if is_initial_load:
            table.merge(sectors_df.filter("has_renda"))
        order_key = f"struct({', '.join(PUBLICATION_ORDER)})"
        applied_df = (
            table.read()
            .filter("id_revisao IS NOT NULL")
            .selectExpr("cd_setor", f"{order_key} AS applied")
        )
        latest_df = latest_per_key(
            parse_revisions(revisions_df), ["cd_setor"], PUBLICATION_ORDER
        )
        candidates_df = left_join_tables(
            latest_df, [valid_sectors_df, applied_df], "cd_setor"
        )
        table.merge(
            candidates_df.filter(
                f"is_valid AND (applied IS NULL OR {order_key} > applied)"
            )
        )

    def quarantine_invalid_revisions() -> None:
        reason_expr = f"coalesce({MALFORMED_REASON_EXPR}, IF(is_valid, NULL, 'unknown_sector')) AS reason"
        validated_df = join_lookup(
            revisions_df, valid_sectors_df, ["cd_setor"], "left"
        ).selectExpr(*revisions_df.columns, reason_expr)
        rejected_revisions_table(spark, warehouse).merge(
            validated_df.filter("reason IS NOT NULL").distinct()
        )

    run_concurrently(spark, [upsert_revisions, quarantine_invalid_revisions])
    return table.read().filter("NOT withdrawn").drop("publicado_em", "withdrawn")


def income_revision_history(
    spark: SparkSession,
    staging_dir: str,
    revision_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the SCD Type 2 history of each sector's income, so that past reports can be reproduced.

    `valid_to` is exclusive. The census row has a null `valid_from`, the current row has a null `valid_to`,
    and a withdrawal leaves a gap in the history.
    """
    sectors_df = materialize(_census_income(Census(spark, staging_dir)))
    revisions_df = parse_revisions(read_revisions(spark, revision_dir or staging_dir))
    # Deduplicate a sector's revisions with the same timestamp: only the highest ID ever took effect.
    revisions_df = latest_per_key(
        revisions_df, ["cd_setor", "publicado_em"], ["id_revisao"]
    )
    revisions_df = join_lookup(
        revisions_df, sectors_df.select("cd_setor", "has_renda"), ["cd_setor"]
    )
    events_df = revisions_df.selectExpr(
        "*", "1 AS events", "int(NOT withdrawn) AS upserts"
    )
    timeline_df = running_sums(
        events_df,
        ["cd_setor"],
        ["publicado_em"],
        ["events", "upserts"],
        look_ahead=True,
    )

    history_exprs = [
        "id_revisao",
        "publicado_em AS valid_from",
        "publicado_em_next AS valid_to",
        *INCOME.values,
    ]
    version_expr = "int(int(has_renda) + upserts_before + 1) AS version"
    revised_df = timeline_df.filter("NOT withdrawn").selectExpr(
        "cd_setor", version_expr, *history_exprs
    )
    first_revision_df = timeline_df.filter("events_before = 0").selectExpr(
        "cd_setor", "publicado_em AS publicado_em_next"
    )
    baseline_df = left_join_tables(
        sectors_df.filter("has_renda"), [first_revision_df], "cd_setor"
    )
    history_df = baseline_df.selectExpr(
        "cd_setor", "1 AS version", *history_exprs
    ).unionByName(revised_df)
    return write_table(
        history_df, warehouse or new_output_path(spark), "income_history"
    )


def incremental_vulnerability_refresh(
    spark: SparkSession,
    staging_dir: str,
    revision_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Rescore the municipalities affected by a revision batch and compare their indices with the census baseline.

    Scores are relative to the municipality, so a revision affects all its neighbourhoods and no others.
    Only the first run reads the census. Batches can be replayed or arrive out of order.
    """
    warehouse = warehouse or new_output_path(spark)
    report_table = vulnerability_table(spark, warehouse)
    inputs_table = vulnerability_inputs_table(spark, warehouse)
    if not inputs_table.exists():
        baseline_df = Census(spark, staging_dir).profile(
            INCOME, SANITATION, LITERACY, names=REPORT_NAME_COLUMNS
        )
        inputs_table.merge(
            baseline_df.selectExpr(
                "*", "timestamp(NULL) AS publicado_em", "bigint(NULL) AS id_revisao"
            )
        )
    baseline_df = inputs_table.read(as_of=0)

    revisions_df = parse_revisions(read_revisions(spark, revision_dir or staging_dir))
    income_exprs = [
        f"IF(withdrawn, NULL, {name}) AS {name}"
        for name in (HOUSEHOLD_HEADS, MEAN_INCOME)
    ]
    revisions_df = revisions_df.selectExpr(
        "cd_setor", *PUBLICATION_ORDER, *income_exprs
    )
    latest_df = broadcast_if_small(
        materialize(latest_per_key(revisions_df, ["cd_setor"], PUBLICATION_ORDER))
    )
    affected_df = materialize(
        baseline_df.join(latest_df, "cd_setor", "left_semi")
        .select("cd_municipio")
        .distinct()
    )

    def write_baseline_report() -> None:
        if not report_table.exists():
            report_table.merge(vulnerability_scores(baseline_df))

    def upsert_and_rescore() -> DataFrame:
        order_key = f"struct({', '.join(PUBLICATION_ORDER)})"
        existing_df = (
            inputs_table.read(groups=affected_df)
            .selectExpr("*", f"{order_key} AS applied")
            .drop(*latest_df.columns[1:])
        )
        inputs_table.merge(
            existing_df.join(latest_df, "cd_setor").filter(
                f"applied.id_revisao IS NULL OR {order_key} > applied"
            )
        )
        return vulnerability_scores(inputs_table.read(groups=affected_df))

    _, rescored_df = run_concurrently(
        spark, [write_baseline_report, upsert_and_rescore]
    )
    after_df = report_table.replace_groups(affected_df, rescored_df)
    return _diff_vulnerability_index(
        report_table.read(as_of=0, groups=affected_df), after_df
    )


def vulnerability_as_of(
    spark: SparkSession,
    staging_dir: str,
    revision_dir: str | None = None,
    instant: str | None = FIRST_QUARTER_END,
) -> DataFrame:
    """Reproduce the national vulnerability report as of `instant`, an ISO 8601 timestamp.

    Applies revisions published at or before `instant`, or all of them if it is None.
    A timestamp without a time zone is treated as UTC.
    """
    revisions_df = read_revisions(spark, revision_dir or staging_dir)
    if instant is not None:
        cutoff = datetime.fromisoformat(instant)
        revisions_df = revisions_df.filter(
            F.col("publicado_em") <= cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
        )
    return vulnerability_scores(
        _with_current_income(
            _with_latest_revision(Census(spark, staging_dir), revisions_df)
        )
    )


def _with_latest_revision(census: Census, revisions_df: DataFrame) -> DataFrame:
    """Return each valid sector's vulnerability inputs and its latest `revision`, if any."""
    revision_expr = f"struct(withdrawn, {HOUSEHOLD_HEADS}, {MEAN_INCOME}) AS revision"
    parsed_df = parse_revisions(revisions_df).selectExpr(
        "cd_setor", *PUBLICATION_ORDER, revision_expr
    )
    latest_df = latest_per_key(parsed_df, ["cd_setor"], PUBLICATION_ORDER)
    sectors_df = left_join_tables(
        census.profile(INCOME, SANITATION, LITERACY), [latest_df], "cd_setor"
    )
    return census.with_names(sectors_df, REPORT_NAME_COLUMNS).select(
        *VULNERABILITY_INPUTS, "revision"
    )


def _with_current_income(sectors_df: DataFrame) -> DataFrame:
    income_exprs = [
        f"CASE WHEN revision IS NULL THEN {name} WHEN NOT revision.withdrawn THEN revision.{name} END AS {name}"
        for name in (HOUSEHOLD_HEADS, MEAN_INCOME)
    ]
    return sectors_df.selectExpr(
        f"* EXCEPT ({HOUSEHOLD_HEADS}, {MEAN_INCOME})", *income_exprs
    )


def _diff_vulnerability_index(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return aggregate(
        before_df.selectExpr("*", "false AS is_after").unionByName(
            after_df.selectExpr("*", "true AS is_after")
        ),
        NEIGHBOURHOOD_KEY,
        presence="CASE WHEN count(*) = 2 THEN 'both' WHEN any(is_after) THEN 'after_only' ELSE 'before_only' END",
        index_before="max(IF(is_after, NULL, indice_vulnerabilidade))",
        index_after="max(IF(is_after, indice_vulnerabilidade, NULL))",
    )
