"""Test the data quality checks against small datasets with hand-calculated results."""

import recenso
from recenso.catalog import AGE_BANDS, HOUSEHOLD_HEADS, HOUSEHOLDS, INCOME, MEAN_INCOME
from tests.inputs import make_sector, make_staging_tables, write_census, write_tables
from tests.support import assert_same_rows

CITY = "3106200"


def test_primary_key_check_counts_duplicates_per_municipality_including_join_fan_out(
    spark, tmp_path
):
    tables = make_staging_tables(
        [
            *[make_sector("copied", pop_total=1)] * 2,
            *[make_sector("two places", cd_bairro=code) for code in ("B1", "B2")],
            *[make_sector("two towns", cd_mun=code) for code in (CITY, "1100015")],
        ]
    )
    tables |= {
        "stg_domicilio1": [{"cd_setor": "copied"}] * 2,
        "stg_domicilio2": [{"setor": "copied"}] * 3,
    }
    expected = [
        (CITY, "indicador_populacao", "copied", 2),
        (CITY, "indicador_saneamento", "copied", 6),
        (CITY, "setor_censitario", "two places", 2),
    ]
    assert_same_rows(
        recenso.check_primary_key(spark, write_tables(tmp_path, **tables)), expected
    )


def test_foreign_key_check_flags_padded_and_empty_keys_and_ignores_nulls(
    spark, tmp_path
):
    tables = make_staging_tables(
        [
            make_sector("S1"),
            make_sector("S1"),
            make_sector("S2", cd_mun=None, area_km2=-1),
            make_sector(""),
        ]
    )
    tables["stg_domicilio3"] = [
        {"setor": key} for key in ("S1", "S2", "S1 ", "S1 ", "", None)
    ]
    expected = [("stg_domicilio3", "S1 ", 2), ("stg_domicilio3", "", 1)]
    assert_same_rows(
        recenso.check_foreign_key(spark, write_tables(tmp_path, **tables)), expected
    )


def test_row_predicates_pass_on_null_operands_and_sewer_rule_uses_max_household_count(
    spark, tmp_path
):
    literate_counts = {
        f"alf_{band}_sabe_ler": 1 for band in ("15mais", "15_29", "30_59", "60mais")
    }
    sectors = [
        *[make_sector("sexes", pop_total=5, pop_masculina=2, pop_feminina=2)] * 2,
        make_sector(
            "withheld", pop_total=5, pop_masculina="X", pop_feminina=9, area_km2=0
        ),
        make_sector("rounded", pop_total=5, pop_masculina="2.5", pop_feminina=2),
        make_sector(
            "ages",
            pop_total=12,
            **dict.fromkeys(AGE_BANDS, 1),
            area_km2="-0,1",
            **literate_counts,
        ),
        make_sector("sewers", domicilios_pp_ocupados=3, esgoto_rede_geral=8),
        make_sector("sewers", domicilios_pp_ocupados=8, esgoto_rede_geral=9),
        make_sector("", area_km2=-1),
    ]
    expected = [("sexes", "sex_total", 2), ("sewers", "sewer_households", 1)]
    expected += [("ages", rule, 1) for rule in ("age_total", "area", "literate_total")]
    assert_same_rows(
        recenso.check_row_predicate(spark, write_census(tmp_path, sectors)), expected
    )


def test_parse_audit_classifies_each_cell_once_and_accepts_commas_only_in_decimal_columns(
    spark, tmp_path
):
    raw_values = [None, "", "X", "x", " ", "1,5", "-2.5", "1e2"]
    sectors = [
        make_sector(None, pop_total=value, responsaveis_domicilio=value)
        for value in raw_values
    ]
    result = recenso.parse_failure_audit(spark, write_census(tmp_path, sectors))
    audit = {row.variavel: row[2:] for row in result.collect()}
    assert len(audit) == 36
    assert audit["v01006"] == (2, 1, 3, 2, -3.0, 100.0)
    assert audit["v06001"] == (2, 1, 2, 3, -2.5, 100.0)
    assert audit["v00001"] == (0, 0, 0, 0, None, None)


def test_coverage_treats_conflicting_rows_as_missing_and_all_null_rows_as_uncovered(
    spark, tmp_path
):
    sectors = [
        make_sector("complete", **dict.fromkeys(INCOME.values, 1)),
        make_sector("partial", **{HOUSEHOLD_HEADS: 1}),
        make_sector("empty", **{HOUSEHOLD_HEADS: "X"}),
        *[make_sector("conflicting", **{HOUSEHOLD_HEADS: heads}) for heads in (1, 2)],
        make_sector("absent"),
    ]
    expected = [
        (CITY, f"indicador_{name}", 5, 5, 0, 0, 0.0)
        for name in ("populacao", "saneamento", "alfabetizacao")
    ]
    result = recenso.indicator_coverage(spark, write_census(tmp_path, sectors))
    assert_same_rows(result, [*expected, (CITY, "indicador_renda", 5, 2, 1, 1, 0.4)])


def test_name_conflicts_break_frequency_ties_lexicographically(spark, tmp_path):
    sectors = [
        make_sector(None, nm_bairro=name)
        for name in ("alfa", "alfa", "Álfa", "Álfa", "Alfa", "", None)
    ]
    sectors += [
        make_sector("S1", cd_bairro="", nm_bairro=name) for name in ("one", "two")
    ]
    result = recenso.territory_name_conflicts(spark, write_census(tmp_path, sectors))
    assert_same_rows(result, [(CITY, "bairro", "B1", 3, 5, "Alfa", "alfa", 2)])


def test_flags_neighbourhoods_that_span_sub_districts_or_share_a_name(spark, tmp_path):
    sectors = [
        make_sector("S1"),
        make_sector("S2"),
        make_sector("S3", cd_subdist=""),
        make_sector("S4", cd_bairro="B2"),
        make_sector("S5", cd_bairro="B3", nm_bairro="ALFA"),
        make_sector("S6", cd_bairro=""),
    ]
    expected = [
        ("R1", "B1", "Alfa", 2, 2, 2),
        ("SEM_REGIONAL", "B1", "Alfa", 1, 2, 1),
        ("R1", "B2", "Alfa", 1, 1, 2),
    ]
    result = recenso.neighbourhood_identity_audit(
        spark, write_census(tmp_path, sectors)
    )
    assert_same_rows(result.drop("cd_municipio"), expected)


def test_outlier_detection_interpolates_medians_and_requires_nonzero_mad(
    spark, tmp_path
):
    incomes = {CITY: [100, 110, 130, 1000, 0], "flat": [50, 50, 50, 9000]}
    sectors = [
        make_sector(f"{municipality}-{i}", cd_mun=municipality, **{MEAN_INCOME: income})
        for municipality, values in incomes.items()
        for i, income in enumerate(values)
    ]
    result = recenso.income_outlier_sectors(spark, write_census(tmp_path, sectors))
    assert_same_rows(
        result, [(f"{CITY}-3", CITY, 1000.0, 120.0, 15.0, 0.6745 * 880 / 15)]
    )


def test_cross_file_tolerance_is_ten_percent_of_larger_value(spark, tmp_path):
    sectors = [
        make_sector(str(residents), pop_total=100, moradores_domicilios=residents)
        for residents in (90, 89, 111, "X")
    ]
    sectors.append(make_sector("zeros", **{HOUSEHOLDS: 0, HOUSEHOLD_HEADS: 0}))
    result = recenso.cross_file_consistency(spark, write_census(tmp_path, sectors))
    assert_same_rows(
        result, [(CITY, "residents", 3, 1, 11.0), (CITY, "households", 1, 0, 0.0)]
    )


def test_withheld_cell_exposure_includes_transitively_derived_values(spark, tmp_path):
    age_counts = dict.fromkeys(AGE_BANDS, 1)
    sectors = [
        make_sector(
            "ages, total, men",
            **age_counts,
            pop_total="X",
            pop_masculina="X",
            pop_feminina=9,
        ),
        make_sector(
            "sexes, total, infants",
            **age_counts | {"pop_0_4": "X"},
            pop_total=None,
            pop_masculina=2,
            pop_feminina=9,
        ),
        make_sector(
            "safe",
            **age_counts | {"pop_0_4": "X"},
            pop_total="X",
            pop_masculina="X",
            pop_feminina=9,
        ),
    ]
    result = recenso.withheld_cell_exposure(
        spark, write_census(tmp_path, sectors)
    ).drop("tabela")
    assert_same_rows(result, [("v01006", 2, 1), ("v01007", 2, 1), ("v01031", 2, 1)])


def test_reconciliation_assigns_first_matching_outcome_to_each_sector(spark, tmp_path):
    def make_complete_sector(code, residents, **overrides):
        indicators = {
            HOUSEHOLD_HEADS: 5,
            MEAN_INCOME: 9,
            "renda_mediana_responsavel": 9,
            HOUSEHOLDS: 10,
            "esgoto_rede_geral": 1,
        }
        literacy = {"alf_15mais_sabe_ler": 1, "alf_15mais_nao_sabe_ler": 1}
        return make_sector(
            code, pop_total=residents, **indicators | literacy | overrides
        )

    sectors = [
        make_complete_sector("whole", 1),
        make_complete_sector("namesake", 10, cd_bairro="B2", esgoto_rede_geral="X"),
        make_complete_sector("no heads", 100, **{HOUSEHOLD_HEADS: 0, HOUSEHOLDS: 500}),
        make_sector("bare"),
    ]
    outcomes = {
        "national_income_inequality": [("complete", 2, 11)],
        "national_sanitation_vs_income": [("small_group", 2, 11)],
        "national_vulnerability_index": [("complete", 1, 1), ("partial", 1, 10)],
    }
    common_outcomes = [("filtered", 1, 100), ("no_row", 1, None)]
    expected = [
        (CITY, report, *row)
        for report, rows in outcomes.items()
        for row in rows + common_outcomes
    ]
    assert_same_rows(
        recenso.report_reconciliation(spark, write_census(tmp_path, sectors)), expected
    )
