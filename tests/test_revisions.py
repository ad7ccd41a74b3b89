"""Tests for applying revisions in batches, including out-of-order and replayed batches."""

import pytest

import recenso
from recenso.catalog import HOUSEHOLD_HEADS, HOUSEHOLDS, MEAN_INCOME
from recenso.plans.updates.income import rejected_revisions_table, vulnerability_table
from tests.inputs import (
    make_dirty_tables,
    timestamp_at_hour,
    make_revision,
    make_sector,
    make_staging_tables,
    write_tables,
)
from tests.support import assert_same_rows, run_sql_definition

DEFAULT_MEASURES = {
    HOUSEHOLD_HEADS: 10,
    MEAN_INCOME: 100,
    HOUSEHOLDS: 30,
    "esgoto_rede_geral": 9,
    "alf_15mais_sabe_ler": 50,
}


@pytest.fixture
def census(tmp_path):
    sectors = [
        make_sector(code, cd_bairro=code, nm_bairro=code, **DEFAULT_MEASURES)
        for code in ("S1", "S2")
    ]
    no_income_sector = make_sector(
        "S3",
        cd_bairro="S3",
        nm_bairro="S3",
        domicilios_pp_ocupados=30,
        alf_15mais_sabe_ler=50,
    )
    other_municipality_sector = make_sector("S4", cd_mun="1100015", **DEFAULT_MEASURES)
    return write_tables(
        tmp_path / "census",
        **make_staging_tables([*sectors, no_income_sector, other_municipality_sector]),
    )


def test_late_arriving_older_upsert_does_not_undo_withdrawal(spark, census, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    invalid_revisions = [
        make_revision(7, "S9", 1, 1),
        make_revision(8, "S2", None, 1),
        make_revision(9, "S2", 1, 1, operacao="UPSERT"),
        make_revision(10, None, 1),
    ]
    valid_revisions = [make_revision(1, "S1", 5), make_revision(3, "S3", 5, 300)]
    newer_dir = write_tables(
        tmp_path / "newer", renda_revisoes=valid_revisions + invalid_revisions * 2
    )
    older_dir = write_tables(
        tmp_path / "older",
        renda_revisoes=[make_revision(4, "S1", 4, 400), make_revision(2, "S3", 5, 200)],
    )
    for batch_dir in (newer_dir, older_dir, newer_dir):
        result = recenso.income_revision_upsert(spark, census, batch_dir, warehouse)
        income_df = result.select("cd_setor", "renda_media_responsavel", "id_revisao")
        assert_same_rows(
            income_df, [("S2", 100.0, None), ("S3", 300.0, 3), ("S4", 100.0, None)]
        )
    expected_rejections = [
        (7, "unknown_sector"),
        (8, "no_publication_time"),
        (9, "unknown_operation"),
        (10, "no_sector"),
    ]
    assert_same_rows(
        rejected_revisions_table(spark, warehouse)
        .read()
        .select("id_revisao", "reason"),
        expected_rejections,
    )


def test_batched_upserts_match_full_feed(spark, awkward, tmp_path):
    revisions = make_dirty_tables()["renda_revisoes"]
    for batch_index in range(3):
        batch_dir = write_tables(
            tmp_path / str(batch_index), renda_revisoes=revisions[batch_index::3]
        )
        result = recenso.income_revision_upsert(
            spark, awkward, batch_dir, str(tmp_path / "warehouse")
        )
    assert_same_rows(result, run_sql_definition("income_revision_upsert", awkward))


def test_withdrawal_leaves_validity_gap_in_history(spark, census, tmp_path):
    revisions = [
        make_revision(5, "S1", 1, 110),
        make_revision(6, "S1", 1, 120),
        make_revision(2, "S1", 2),
        make_revision(1, "S1", 3, 130),
    ]
    history_df = recenso.income_revision_history(
        spark, census, write_tables(tmp_path, renda_revisoes=revisions)
    )
    versions_df = history_df.filter("cd_setor = 'S1'").select(
        "version", "valid_from", "valid_to", "renda_media_responsavel"
    )
    assert_same_rows(
        versions_df,
        [
            (1, None, timestamp_at_hour(1), 100.0),
            (2, timestamp_at_hour(1), timestamp_at_hour(2), 120.0),
            (3, timestamp_at_hour(3), None, 130.0),
        ],
    )


def test_incremental_refresh_adds_and_removes_groups_without_rewriting_other_municipalities(
    spark, census, tmp_path
):
    feed_dir = write_tables(
        tmp_path / "feed",
        renda_revisoes=[make_revision(1, "S1", 1), make_revision(2, "S3", 1, 300)],
    )
    result = recenso.incremental_vulnerability_refresh(
        spark, census, feed_dir, str(tmp_path)
    )
    expected = [("S1", "before_only"), ("S2", "both"), ("S3", "after_only")]
    assert_same_rows(result.select("nm_bairro", "presence"), expected)
    report_table = vulnerability_table(spark, str(tmp_path))
    assert_same_rows(
        report_table.read().select("nm_bairro"), [("Alfa",), ("S2",), ("S3",)]
    )
    assert {
        row.cd_municipio
        for row in spark.read.parquet(f"{report_table.path}/batch-*").collect()
    } == {"3106200"}


def test_incremental_refresh_matches_full_rebuild(spark, awkward, tmp_path):
    partial_feed_dir = write_tables(
        tmp_path / "early", renda_revisoes=make_dirty_tables()["renda_revisoes"][:40]
    )
    for feed_dir in (partial_feed_dir, awkward, awkward):
        result = recenso.incremental_vulnerability_refresh(
            spark, awkward, feed_dir, str(tmp_path)
        )
    assert_same_rows(
        result, run_sql_definition("incremental_vulnerability_refresh", awkward)
    )
    assert_same_rows(
        vulnerability_table(spark, str(tmp_path)).read(),
        run_sql_definition("revised_vulnerability_index", awkward),
    )


def test_out_of_order_batches_match_full_rebuild_and_read_census_only_on_first_run(
    spark, awkward, tmp_path
):
    revisions = make_dirty_tables()["renda_revisoes"]
    for batch_index, staging_dir in [(2, awkward), (0, "gone"), (1, "gone")]:
        batch_dir = write_tables(
            tmp_path / str(batch_index), renda_revisoes=revisions[batch_index::3]
        )
        recenso.incremental_vulnerability_refresh(
            spark, staging_dir, batch_dir, str(tmp_path)
        )
    assert_same_rows(
        vulnerability_table(spark, str(tmp_path)).read(),
        run_sql_definition("revised_vulnerability_index", awkward),
    )


@pytest.mark.parametrize("instant", ["2025-01-02T06:00", "2025-01-02T03:00-03:00"])
def test_as_of_report_excludes_revisions_published_after_cutoff(
    spark, awkward, tmp_path, instant
):
    tables = make_dirty_tables()
    published_revisions = [
        row
        for row in tables["renda_revisoes"]
        if row["publicado_em"] and row["publicado_em"] <= timestamp_at_hour(30)
    ]
    snapshot_dir = write_tables(
        tmp_path, **{**tables, "renda_revisoes": published_revisions}
    )
    result = recenso.vulnerability_as_of(spark, awkward, instant=instant)
    assert_same_rows(
        result, run_sql_definition("revised_vulnerability_index", snapshot_dir)
    )
