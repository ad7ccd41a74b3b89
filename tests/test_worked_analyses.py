"""Test the analyses against small datasets with hand-calculated results."""

import math

import recenso
from recenso.catalog import (
    AGE_BANDS,
    HOUSEHOLD_HEADS,
    HOUSEHOLDS,
    LITERACY_BANDS,
    MEAN_INCOME,
)
from tests.inputs import make_sector, write_census
from tests.support import assert_same_rows

CITY = "3106200"


def make_living_conditions_sector(
    code, income, sewer_households, illiterate=0, households=100, **overrides
):
    """Build a sector with 10 household heads and 100 residents aged 15 or over."""
    literacy = {
        "alf_15mais_sabe_ler": 100 - illiterate,
        "alf_15mais_nao_sabe_ler": illiterate,
    }
    indicators = {
        HOUSEHOLD_HEADS: 10,
        MEAN_INCOME: income,
        HOUSEHOLDS: households,
        "esgoto_rede_geral": sewer_households,
    }
    return make_sector(code, **indicators, **literacy, **overrides)


def test_rollup_groups_null_state_separately_and_returns_null_density_for_zero_area(
    spark, tmp_path
):
    sectors = [
        make_sector(
            "S1", pop_total=30, area_km2=2, **{HOUSEHOLD_HEADS: 1, MEAN_INCOME: 100}
        ),
        make_sector(
            "S2",
            cd_bairro="",
            area_km2=3,
            **{HOUSEHOLD_HEADS: 3, MEAN_INCOME: 200, HOUSEHOLDS: 4},
        ),
        make_sector(
            "S3",
            cd_mun="9",
            cd_uf=None,
            pop_total=5,
            area_km2=0,
            **{HOUSEHOLD_HEADS: 7, MEAN_INCOME: 0},
        ),
    ]
    city_metrics = (2, 30, 4, 5.0, 6.0, 175.0)
    null_state_metrics = (1, 5, None, 0.0, None, None)
    expected = [
        ("pais", None, None, None, None, 3, 35, 4, 5.0, 7.0, 175.0),
        ("uf", "31", None, None, None, *city_metrics),
        ("municipio", "31", CITY, None, None, *city_metrics),
        ("regional", "31", CITY, "R1", None, *city_metrics),
        ("bairro", "31", CITY, "R1", "B1", 1, 30, None, 2.0, 15.0, 100.0),
        ("bairro", "31", CITY, "R1", "SEM_BAIRRO", 1, None, 4, 3.0, None, 200.0),
        ("uf", None, None, None, None, *null_state_metrics),
        ("municipio", None, "9", None, None, *null_state_metrics),
        ("regional", None, "9", "R1", None, *null_state_metrics),
        ("bairro", None, "9", "R1", "B1", *null_state_metrics),
    ]
    assert_same_rows(
        recenso.territory_rollup(spark, write_census(tmp_path, sectors)), expected
    )


def test_vulnerability_ranking_breaks_ties_by_code_and_excludes_small_sectors(
    spark, tmp_path
):
    # Each indicator is at its mean, or exactly one sample standard deviation from it.
    sectors = [
        make_living_conditions_sector(code, 100, 10, 30) for code in ("b", "B")
    ] + [make_living_conditions_sector(code, 300, 90, 10) for code in ("y", "x")]
    sectors += [
        make_living_conditions_sector("middle", 200, 10, 20, households=20),
        make_living_conditions_sector("small", 1, 0, 99, households=19),
    ]
    result = recenso.sector_vulnerability_ranking(
        spark, write_census(tmp_path, sectors)
    ).drop("cd_municipio")
    expected = [
        ("B", 3.0, 1, 1),
        ("b", 3.0, 2, 3),
        ("middle", 0.0, 3, 5),
        ("x", -3.0, 4, 7),
        ("y", -3.0, 5, 9),
    ]
    assert_same_rows(result, expected)


def test_median_age_at_band_boundary_within_band_and_in_open_ended_band(
    spark, tmp_path
):
    counts_by_municipality = {
        "half": {"pop_0_4": 5, "pop_30_39": 5},
        "inside": {"pop_10_14": 2, "pop_40_49": 8},
        "old": {"pop_60_69": 1, "pop_70_mais": 3, "pop_feminina": 0},
        "nobody": {},
        "withheld": {"pop_5_9": "X"},
    }
    defaults = dict.fromkeys(AGE_BANDS, 0) | {"pop_masculina": 3, "pop_feminina": 2}
    sectors = [
        make_sector(municipality, cd_mun=municipality, **defaults | counts)
        for municipality, counts in counts_by_municipality.items()
    ]
    expected = [
        ("half", 1, 5, 5, 0, 1.0, 1.5, 5.0),
        ("inside", 1, 2, 8, 0, 0.25, 1.5, 43.75),
        ("old", 1, 0, 0, 4, None, None, 70.0),
        ("nobody", 1, 0, 0, 0, None, 1.5, None),
    ]
    assert_same_rows(
        recenso.age_structure(spark, write_census(tmp_path, sectors)), expected
    )


def test_illiteracy_is_age_standardised_to_national_population(spark, tmp_path):
    def make_literacy_counts(*pairs):
        columns = [
            f"alf_{band}_{ability}_ler"
            for band in LITERACY_BANDS
            for ability in ("sabe", "nao_sabe")
        ]
        return dict(zip(columns, sum(pairs, ())))

    sectors = [
        make_sector("S1", **make_literacy_counts((9, 1), (8, 2), (5, 5))),
        make_sector(
            "S2", cd_subdist="R2", **make_literacy_counts((70, 0), (0, 0), ("X", 4))
        ),
        make_sector("S3", cd_subdist="R3"),
    ]
    expected = [
        ("R1", 0.1, 0.2, 0.5, 0.15),
        ("R2", 0.0, None, None, None),
        ("R3", None, None, None, None),
    ]
    assert_same_rows(
        recenso.illiteracy_by_age(spark, write_census(tmp_path, sectors)).drop(
            "cd_municipio"
        ),
        expected,
    )


def test_service_coverage_normalises_zones_and_does_not_cap_shares(spark, tmp_path):
    cases = [
        (" RURAL ", 10, 5),
        ("rural", 30, 45),
        ("Rural", 50, "X"),
        (None, 4, 1),
        ("Urbana", 0, 0),
    ]
    sectors = [
        make_living_conditions_sector(
            i, 1, sewer_households, households=households, situacao=zone
        )
        for i, (zone, households, sewer_households) in enumerate(cases)
    ]
    result = recenso.service_coverage_urban_rural(
        spark, write_census(tmp_path, sectors)
    ).drop("cd_municipio")
    expected = [
        ("rural", "esgoto_rede_geral", 2, 40, 50, 1.25),
        ("desconhecida", "esgoto_rede_geral", 1, 4, 1, 0.25),
    ]
    assert_same_rows(result, expected)


def test_correlation_averages_tied_ranks_and_requires_three_sectors_and_nonzero_variance(
    spark, tmp_path
):
    pairs_by_municipality = {
        "tied": [(1, 10), (1, 20), (2, 30), (8, 40)],
        "flat": [(1, 7), (2, 7), (3, 7)],
        "two": [(1, 1), (2, 2)],
    }
    sectors = [
        make_living_conditions_sector(
            f"{municipality}{pair}", *pair, cd_mun=municipality
        )
        for municipality, pairs in pairs_by_municipality.items()
        for pair in pairs
    ]
    expected_tied_row = ("tied", 4, 11 / math.sqrt(34 * 5), 4.5 / math.sqrt(4.5 * 5))
    result = recenso.sanitation_income_correlation(
        spark, write_census(tmp_path, sectors)
    )
    assert_same_rows(
        result, [expected_tied_row, ("flat", 3, None, None), ("two", 2, None, None)]
    )


def test_equal_incomes_share_a_decile_and_denominator_excludes_withheld_sectors(
    spark, tmp_path
):
    cases = [(100, 5, 10), (200, 10, 40), (200, "X", 39), (300, 11, 11), (0, 1, 1000)]
    sectors = [
        make_living_conditions_sector(
            i, income, sewer_households, households=households
        )
        for i, (income, sewer_households, households) in enumerate(cases)
    ]
    expected = [
        (1, 1, 10, 100.0, 100.0, None, 0.5, None),
        (2, 2, 79, 200.0, 200.0, None, 0.25, None),
        (9, 1, 11, 300.0, 300.0, None, 1.0, None),
    ]
    assert_same_rows(
        recenso.services_by_income_decile(spark, write_census(tmp_path, sectors)),
        expected,
    )


def test_priority_list_stops_at_exactly_half_of_sewer_deficit(spark, tmp_path):
    sectors = [
        make_living_conditions_sector(code, 1, sewer_households, cd_bairro=code)
        for code, sewer_households in zip("dcbae", (75, 75, 75, 75, 140))
    ]
    sectors += [
        make_living_conditions_sector("stateless", 1, 93, cd_mun="8", cd_uf=None),
        make_living_conditions_sector("served", 1, 100, cd_mun="9", cd_uf="11"),
    ]
    expected = [
        ("31", 1, CITY, "a|R1", 25, 0.25),
        ("31", 2, CITY, "b|R1", 25, 0.5),
        (None, 1, "8", "B1|R1", 7, 1.0),
    ]
    assert_same_rows(
        recenso.sewer_deficit_priority(spark, write_census(tmp_path, sectors)), expected
    )


def test_imputes_income_from_lowest_territory_level_with_a_donor(spark, tmp_path):
    donors = [
        make_sector(
            f"D{n}", cd_bairro=f"B{n}", **{HOUSEHOLD_HEADS: n, MEAN_INCOME: 100 * n}
        )
        for n in (1, 3)
    ]
    recipients = [
        make_sector("G1"),
        make_sector("G2", cd_bairro="B2"),
        make_sector("G3", cd_subdist="R2"),
        make_sector("G4", cd_mun="9"),
    ]
    zero_income_sector = make_sector(
        "zero", cd_bairro="B2", **{HOUSEHOLD_HEADS: 5, MEAN_INCOME: 0}
    )
    expected = [
        ("G1", CITY, "bairro", 1, 100.0),
        ("G2", CITY, "regional", 2, 250.0),
        ("G3", CITY, "municipio", 2, 250.0),
        ("G4", "9", "pais", 2, 250.0),
    ]
    input_dir = write_census(tmp_path, [*donors, *recipients, zero_income_sector])
    assert_same_rows(recenso.missing_income_imputation(spark, input_dir), expected)
    no_donor_result = recenso.missing_income_imputation(
        spark, write_census(tmp_path / "alone", [recipients[0], zero_income_sector])
    )
    assert_same_rows(no_donor_result, [("G1", CITY, None, 0, None)])


def test_rank_stability_reports_rank_changes_when_one_indicator_is_omitted(
    spark, tmp_path
):
    # Signed z-scores for income, sewer coverage and illiteracy: a is (1, 1, -1), b (0, 0, 0) and c (-1, -1, 1).
    indicators = {"a": (100, 10, 10), "b": (200, 50, 20), "c": (300, 90, 30)}
    sectors = [
        make_living_conditions_sector(name, *values, cd_bairro=name, nm_bairro=name)
        for name, values in indicators.items()
    ]
    result = recenso.vulnerability_rank_stability(
        spark, write_census(tmp_path, sectors)
    )
    expected = [("a", 1, 1, 1, 1), ("b", 2, 1, 1, 2), ("c", 3, 1, 1, 3)]
    assert_same_rows(result.drop("cd_municipio", "cd_regional"), expected)
