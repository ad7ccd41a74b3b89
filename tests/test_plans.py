"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

import recenso
from recenso.catalog import (
    DEMOGRAPHY,
    HOUSEHOLD_HEADS,
    HOUSEHOLDS,
    INDICATORS,
    MEAN_INCOME,
    POPULATION,
)
from recenso.model.census import Census
from recenso.operators.ordered import exact_median
from recenso.sources.batches import KeyedTable
from recenso.sources.tables import read_table
from tests.inputs import (
    add_part,
    make_delivery,
    make_revision,
    make_sector,
    write_census,
    write_tables,
)
from tests.support import assert_same_rows, final_plan, capture_stage_metrics

pytestmark = pytest.mark.usefixtures("cluster_plans")


def test_profile_shuffles_each_source_once_without_broadcasts(spark, awkward):
    plan = final_plan(Census(spark, awkward).profile(*INDICATORS))
    assert (
        plan.count("FileScan")
        == plan.count("Exchange")
        == plan.count("Exchange hashpartitioning(cd_setor")
        == 6
    )


def test_unused_measures_are_not_shuffled(spark, awkward):
    plan = final_plan(Census(spark, awkward).profile(POPULATION).select("pop_total"))
    assert re.findall(r"partial_min\((pop_\w+)#", plan) == ["pop_total"]


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    """Write a census of 100 municipalities with 300 sectors each.

    The first has two extra sector codes: one with the last municipality's prefix and one with an out-of-range prefix.
    """
    measures = {
        HOUSEHOLD_HEADS: 10,
        MEAN_INCOME: 100,
        HOUSEHOLDS: 30,
        "pop_total": 1,
        "alf_15mais_sabe_ler": 5,
    }
    codes = [
        (f"{municipality}{n:08d}", municipality)
        for municipality in range(1100000, 1100100)
        for n in range(300)
    ]
    codes += [("110009999999999", 1100000), ("999999900000000", 1100000)]
    sectors = [
        make_sector(code, cd_mun=municipality, **measures)
        for code, municipality in codes
    ]
    return write_census(tmp_path_factory.mktemp("country"), sectors)


def test_municipality_filter_is_pushed_down_to_scan(spark, configure, country):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(
        Census(spark, country, "1100007").profile(
            POPULATION, names=["nm_regional", "nm_bairro"]
        )
    )
    (scan,) = (line for line in plan.splitlines() if "FileScan" in line)
    assert "stg_demografia" in scan and "StringStartsWith(cd_setor,1100007)" in scan


@pytest.mark.parametrize("listed_prefixes", [32, 0], ids=["filtered", "joined"])
def test_mismatched_sector_prefixes_load_only_referenced_municipalities(
    spark, monkeypatch, country, listed_prefixes
):
    monkeypatch.setattr("recenso.model.census.LISTED_PREFIXES", listed_prefixes)
    # The limit is large enough to broadcast the prefixes, but not the sector codes.
    monkeypatch.setattr("recenso.operators.joins.BROADCAST_LIMIT_BYTES", 1000)
    assert Census(spark, country, "1100000").staged(DEMOGRAPHY).count() == 602
    with capture_stage_metrics(spark) as metrics:
        assert (
            recenso.population_by_regional(spark, country, "1100000").first().pop_total
            == 302
        )
    assert metrics["shuffled"] < 2000 and metrics["read"] < 2.2 * 30_000


def test_territory_names_are_joined_after_aggregation(spark, country):
    with capture_stage_metrics(spark) as metrics:
        assert (
            len(recenso.national_population_by_regional(spark, country).collect())
            == 100
        )
    assert 2 * 30_000 < metrics["shuffled"] < 2.1 * 30_000


@pytest.mark.parametrize(
    "job", [recenso.incremental_vulnerability_refresh, recenso.stream_current_income]
)
def test_incremental_revision_shuffles_only_affected_municipality(
    spark, country, tmp_path, job
):
    feed = write_tables(
        tmp_path / "feed", renda_revisoes=[make_revision(1, "110000700000001", 1, 500)]
    )
    job(spark, country, feed, str(tmp_path))
    add_part(feed, "renda_revisoes", [make_revision(2, "110000700000002", 1, 700)])
    with capture_stage_metrics(spark) as metrics:
        job(spark, country, feed, str(tmp_path)).collect()
    assert 0 < metrics["shuffled"] < 3000


def test_merge_above_broadcast_limit_avoids_shuffling_unaffected_rows(
    spark, monkeypatch, country, tmp_path
):
    monkeypatch.setattr("recenso.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    content = b"cd_setor;v00001\n" + b"".join(
        b"1100007%08d;31\n" % n for n in range(100)
    )
    feed = write_tables(tmp_path / "feed", entregas=[make_delivery(1, content)])
    with capture_stage_metrics(spark) as metrics:
        changes = recenso.delivery_merge(spark, country, feed, str(tmp_path)).collect()
    assert [row.action for row in changes] == ["updated"] * 100 and metrics[
        "shuffled"
    ] < 3000
    merged_df = read_table(spark, str(tmp_path), "stg_domicilio1")
    assert_same_rows(merged_df.groupBy("v00001").count(), [("30", 29_902), ("31", 100)])


def test_national_refresh_shuffles_each_source_and_profile_once(
    spark, monkeypatch, country, tmp_path
):
    monkeypatch.setattr("recenso.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    with capture_stage_metrics(spark) as metrics:
        recenso.national_refresh(spark, country, str(tmp_path), str(tmp_path)).collect()
    # Expect six shuffles: five non-empty sources plus the profile.
    assert 6 * 30_000 < metrics["shuffled"] < 6.3 * 30_000


def test_exact_median_packs_small_group_values_before_shuffle(spark):
    df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id DIV 300 AS team", "double(id % 300) AS value"
    )
    with capture_stage_metrics(spark) as metrics:
        medians = exact_median(df, ["team"], "value", "median").collect()
    assert (
        sorted(medians) == [(team, 149.5) for team in range(100)]
        and metrics["shuffled"] < 1000
    )


def test_delivery_refresh_shuffles_only_affected_sectors_for_change_detection(
    spark, country, tmp_path
):
    header = b"cd_setor;situacao;area_km2;cd_uf;nm_uf;cd_mun;nm_mun;cd_subdist;nm_subdist;cd_bairro;nm_bairro\n"
    rename_csv = (
        header + b"110000800000000;Urbana;1;31;Estado;1100008;Aldeia;R1;Norte;B1;Alfa\n"
    )
    files = [
        make_delivery(1, b"cd_setor;v00001\n110000700000001;31\n"),
        make_delivery(2, rename_csv, tabela="stg_setores_br"),
    ]
    feed = write_tables(tmp_path / "feed", entregas=files)
    with capture_stage_metrics(spark) as metrics:
        changes = recenso.delivery_refresh(
            spark, country, feed, str(tmp_path), str(tmp_path)
        ).collect()
    renamed = {f"1100008{n:08d}": ["nm_municipio"] for n in range(300)}
    assert {row.cd_setor: row.changed_columns for row in changes} == renamed | {
        "110000700000001": [HOUSEHOLDS]
    }
    assert metrics["shuffled"] < 6.7 * 30_000


def test_clustered_table_reads_one_group_without_full_scan(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "members",
        "id bigint, team bigint",
        ["id"],
        cluster_by=["team"],
    )
    for ids_df in (spark.range(80_000), spark.range(79_000, 81_000)):
        table.merge(ids_df.selectExpr("id", "id % 1000 AS team"))
    with capture_stage_metrics(spark) as metrics:
        members = table.read(groups=spark.range(7, 8).toDF("team")).collect()
    assert (
        sorted(members) == [(member_id, 7) for member_id in range(7, 81_000, 1000)]
        and metrics["read"] < 16_000
    )


def test_densest_neighbourhoods_applies_group_limit_before_shuffle(spark, awkward):
    plan = final_plan(recenso.national_densest_neighbourhoods(spark, awkward))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [("dictionary_projection", 0), ("check_foreign_key", 1), ("check_not_null", 1)],
)
def test_scan_jobs_have_expected_shuffle_count(spark, awkward, job, shuffles):
    assert (
        final_plan(getattr(recenso, job)(spark, awkward)).count("Exchange") == shuffles
    )


@pytest.mark.parametrize("municipality", [None, "1100015"])
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, configure, awkward, capsys, municipality
):
    configure({"spark.sql.adaptive.enabled": "false"})
    Census(spark, awkward, municipality).profile(*INDICATORS).select(
        "pop_total", "has_renda"
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "job", ["sector_vulnerability_ranking", "income_gini", "comparable_areas"]
)
def test_results_are_recomputed_after_shuffle_and_cache_loss(spark, awkward, job):
    context = spark.sparkContext._jsc.sc()
    first_shuffle_id = context.newShuffleId()
    result = getattr(recenso, job)(spark, awkward)
    before = result.collect()
    for shuffle_id in range(first_shuffle_id, context.newShuffleId()):
        context.env().blockManager().master().removeShuffle(shuffle_id, True)
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    spark.sparkContext.setJobGroup(job, "after the loss")
    after = result.collect()
    context.clearJobGroup()
    tracker = spark.sparkContext.statusTracker()
    stages = [
        stage
        for job_id in tracker.getJobIdsForGroup(job)
        for stage in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        sum(tracker.getStageInfo(stage).numCompletedTasks > 0 for stage in stages) > 1
    )
    assert_same_rows(after, before)
