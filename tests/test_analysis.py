"""Tests for the analysis and audit jobs on small inputs with independently known results."""

from itertools import product

import pytest

import recenso
from recenso.catalog import (
    HOUSEHOLD_HEADS,
    HOUSEHOLDS,
    MEAN_INCOME,
    RESIDENTS,
    Variable,
)
from tests.inputs import make_sector, make_staging_tables, write_census, write_tables
from tests.support import assert_same_rows


def test_gini_equals_half_the_relative_mean_absolute_difference(spark, tmp_path):
    earners = [(3, 500), (10, 500), (1, 9000), (7, 1250), (2, 40)]
    sectors = [
        make_sector(f"S{n}", **{HOUSEHOLD_HEADS: heads, MEAN_INCOME: income})
        for n, (heads, income) in enumerate(earners)
    ]
    weighted_diff_sum = sum(
        w * v * abs(x - y) for (w, x), (v, y) in product(earners, repeat=2)
    )
    gini = weighted_diff_sum / (
        2 * sum(w for w, _ in earners) * sum(w * x for w, x in earners)
    )
    result = recenso.income_gini(spark, write_census(tmp_path, sectors))
    assert [row.gini for row in result.collect()] == pytest.approx([gini] * 3)


def test_income_outlier_does_not_affect_variance_of_other_neighbourhoods(
    spark, tmp_path
):
    defaults = {HOUSEHOLD_HEADS: 7, "variancia_renda_responsavel": 0}
    incomes = [("B1", 100), ("B1", 400), ("B2", "16999999999999999999999")]
    sectors = [
        make_sector(f"S{n}", cd_bairro=code, **defaults, **{MEAN_INCOME: x})
        for n, (code, x) in enumerate(incomes)
    ]
    result = recenso.income_variance_decomposition(
        spark, write_census(tmp_path, sectors)
    ).first()
    assert result.between_sectors == pytest.approx(2 * 150**2 / 3)


def test_segregation_index_is_zero_for_uniform_coverage_and_one_for_full_separation(
    spark, tmp_path
):
    municipalities = {
        "even": [(10, 5), (40, 20)],
        "apart": [(10, 10), (40, 0)],
        "served": [(10, 10)],
    }
    sectors = [
        make_sector(
            f"{code}{households}",
            cd_mun=code,
            esgoto_rede_geral=served,
            **{HOUSEHOLDS: households},
        )
        for code, counts in municipalities.items()
        for households, served in counts
    ]
    expected = [("even", 2, 0.5, 0.0), ("apart", 2, 0.8, 1.0), ("served", 1, 0.0, None)]
    assert_same_rows(
        recenso.sewer_segregation(spark, write_census(tmp_path, sectors)), expected
    )


def test_smoothing_shrinks_small_sector_rate_and_barely_changes_large_sector_rate(
    spark, tmp_path
):
    counts = {"tiny": (2, 2), "large": (2000, 2000), "usual": (19_000, 1000)}
    sectors = [
        make_sector(
            code, alf_15mais_sabe_ler=literate, alf_15mais_nao_sabe_ler=illiterate
        )
        for code, (literate, illiterate) in counts.items()
    ]
    result = recenso.smoothed_illiteracy(spark, write_census(tmp_path, sectors))
    rates = dict(result.select("cd_setor", "smoothed_rate").collect())
    assert 0.125 < rates["tiny"] < 0.35 and rates["large"] == pytest.approx(
        0.5, abs=0.001
    )


def test_suppressed_cell_is_exposed_only_when_it_is_the_sole_unknown(spark, tmp_path):
    female_counts = {"alone": 8, "covered": "X", "unreadable": "N/D"}
    sectors = [
        make_sector(code, pop_total=10, pop_masculina="X", pop_feminina=cell)
        for code, cell in female_counts.items()
    ]
    result = recenso.withheld_cell_exposure(spark, write_census(tmp_path, sectors))
    assert_same_rows(
        result, [("stg_demografia", "v01007", 3, 1), ("stg_demografia", "v01008", 1, 0)]
    )


def test_repairs_only_keys_that_resolve_to_a_known_sector(spark, tmp_path):
    keys = [{"setor": key} for key in ("11", "11 ", "12.0", "13P", "1,2E+1", "12.5")]
    folder = write_tables(
        tmp_path,
        **make_staging_tables([make_sector("11"), make_sector("12")]),
        stg_domicilio3=keys,
    )
    result = recenso.sector_key_repairs(spark, folder).drop("tabela")
    assert_same_rows(result, [("11 ", "11", 1, False), ("12.0", "12", 1, True)])


def test_municipality_readiness_matches_model_load_outcome(spark, tmp_path):
    shared_key_sectors = [
        make_sector("S1", cd_mun="clean"),
        make_sector("S1", cd_mun="repeats"),
    ]
    folder = write_census(
        tmp_path,
        shared_key_sectors + [make_sector("S2", cd_mun="repeats", pop_total=1)] * 2,
    )
    ready = {
        row.cd_municipio: row.ready
        for row in recenso.load_readiness(spark, folder).collect()
    }
    loaded = {
        municipality: recenso.model_load(spark, folder, municipality).first().written
        for municipality in ready
    }
    assert ready == loaded == {"clean": True, "repeats": False}


def test_projection_accepts_custom_data_dictionary(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        stg_domicilio3=[{"setor": "S1", "nota": "2.5"}, {"setor": "S2", "nota": "2,5"}],
    )
    dictionary = [
        Variable(RESIDENTS, "nota", "caixa d'água"),
        Variable(RESIDENTS, "NOTA", "exact", "double"),
    ]
    expected = [
        ("S1", "nota", "caixa d'água", 3.0),
        ("S1", "nota", "exact", 2.5),
        ("S2", "nota", "exact", 2.5),
    ]
    assert_same_rows(recenso.dictionary_projection(spark, folder, dictionary), expected)
