"""Validate ML models and approximate aggregates against NumPy, exact counts and held-out sectors."""

import numpy as np
import pandas as pd
import pytest

import recenso
from tests.inputs import make_dirty_tables, make_sector, write_census, write_tables
from tests.support import run_sql_definition, read_export, run_sql

KEY = ["cd_municipio", "cd_regional", "nm_bairro"]


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def standardise_frame(pdf):
    return (pdf - pdf.mean()) / pdf.std()


def neighbourhood_points(folder):
    indicators = (
        run_sql_definition("vulnerability_indicators", folder)
        .to_pandas()
        .set_index(KEY)
    )
    return standardise_frame(
        indicators[["income", "sewer", "illiteracy"]].dropna()
    ).sort_index()


def test_similar_neighbourhoods_match_brute_force_knn(spark, folder):
    points = neighbourhood_points(folder)
    municipalities = points.index.get_level_values("cd_municipio").to_numpy()
    distances = np.linalg.norm(points.values[:, None] - points.values, axis=2)
    distances[municipalities[:, None] == municipalities] = np.inf

    result = (
        recenso.similar_neighbourhoods(spark, folder)
        .toPandas()
        .sort_values([*KEY, "ranking"])
    )
    peer_key = [f"peer_{column}" for column in KEY]
    query_idx, peer_idx = (
        points.index.get_indexer(pd.MultiIndex.from_frame(result[key]))
        for key in (KEY, peer_key)
    )
    assert not result.duplicated(KEY + peer_key).any()
    np.testing.assert_allclose(
        result.distance, np.sort(distances)[:, :5].ravel(), atol=1e-9
    )
    np.testing.assert_allclose(
        result.distance, distances[query_idx, peer_idx], atol=1e-9
    )


def test_vulnerability_weights_match_first_principal_component(spark, folder):
    vectors = neighbourhood_points(folder) * [-1, -1, 1]
    _, singular_values, components = np.linalg.svd(vectors.values, full_matrices=False)
    weights = components[0] * np.sign(components[0].sum())
    result = (
        recenso.vulnerability_pca(spark, folder).toPandas().set_index(KEY).sort_index()
    )
    assert result.index.equals(vectors.index)
    np.testing.assert_allclose(result.pop("score"), vectors.values @ weights, atol=1e-9)
    explained_variance_ratio = singular_values[0] ** 2 / np.sum(singular_values**2)
    np.testing.assert_allclose(
        result.drop_duplicates(), [[*weights, explained_variance_ratio]], atol=1e-9
    )


def converged_cost(points, rng):
    centroids = rng.choice(points, 5, replace=False)
    for _ in range(300):
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        labels, previous_centroids = squared_distances.argmin(axis=1), centroids
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return squared_distances.min(axis=1).sum()


def test_sector_typology_is_reproducible_with_cost_near_best_of_ten_runs(
    spark, configure, folder
):
    sectors = (
        run_sql_definition("sector_profile", folder)
        .to_pandas()
        .set_index("cd_setor")
        .sort_index()
    )
    positive_columns = [
        "renda_media_responsavel",
        "pop_total",
        "area_km2",
        "domicilios_pp_ocupados",
    ]
    sectors = sectors[(sectors[positive_columns] > 0).all(axis=1)]
    features = {
        "income": np.log(sectors.renda_media_responsavel),
        "density": np.log(sectors.pop_total / sectors.area_km2),
        "sewer": sectors.esgoto_rede_geral / sectors.domicilios_pp_ocupados,
        "illiteracy": sectors.alf_15mais_nao_sabe_ler
        / (sectors.alf_15mais_nao_sabe_ler + sectors.alf_15mais_sabe_ler),
    }
    points = standardise_frame(
        pd.DataFrame(features).query("0 <= sewer <= 1 and 0 <= illiteracy <= 1")
    )

    result = (
        recenso.sector_typology(spark, folder)
        .toPandas()
        .set_index("cd_setor")
        .sort_index()
    )
    centroids = points.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assert result.index.equals(points.index)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.income.is_monotonic_increasing
    )
    np.testing.assert_allclose(
        result.distance,
        distances[np.arange(len(distances)), result.cluster_id - 1],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) + 1 == result.cluster_id).all()
    best_cost = min(
        converged_cost(points.values, np.random.default_rng(seed)) for seed in range(10)
    )
    assert np.square(result.distance).sum() <= 1.05 * best_cost

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    rerun = (
        recenso.sector_typology(spark, folder)
        .toPandas()
        .set_index("cd_setor")
        .sort_index()
    )
    assert rerun.cluster_id.equals(result.cluster_id)


def test_income_prediction_explains_at_least_half_of_held_out_variance(
    spark, sample, tmp_path
):
    result = recenso.income_prediction(spark, sample, str(tmp_path)).toPandas()
    test = result[result.split == "test"]
    mse = np.mean(np.log(test.predicted / test.observed) ** 2)
    variance = np.var(np.log(test.observed))
    assert mse <= variance / 2
    assert len(test) / result.observed.count() == pytest.approx(0.2, abs=0.02)
    expected = [len(test), mse, variance]
    assert list(
        map(float, read_export(tmp_path, "income_prediction_quality")[1])
    ) == pytest.approx(expected)


def test_sewer_gap_classifier_auc_and_calibration_on_held_out_sectors(
    spark, sample, tmp_path
):
    test = (
        recenso.sewer_gap_classifier(spark, sample, str(tmp_path))
        .where("split = 'test'")
        .toPandas()
    )
    auc = np.mean(
        test.probability[test.underserved].values[:, None]
        > test.probability[~test.underserved].values
    )
    assert auc >= 0.8
    assert test.probability.mean() == pytest.approx(test.underserved.mean(), abs=0.03)
    expected = [len(test), test.underserved.mean(), test.probability.mean(), auc]
    assert list(
        map(float, read_export(tmp_path, "sewer_gap_quality")[1])
    ) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    ("job", "table", "key", "variable", "upper"),
    [
        (
            recenso.income_prediction,
            "stg_renda_responsavel",
            "cd_setor",
            "v06004",
            np.inf,
        ),
        (recenso.sewer_gap_classifier, "stg_domicilio2", "setor", "v00309", 1),
    ],
)
def test_models_score_every_inhabited_sector_without_test_label_leakage(
    spark, awkward, tmp_path, job, table, key, variable, upper
):
    def run_job(folder):
        result = job(spark, folder).toDF("cd_setor", "split", "label", "estimate")
        return result.toPandas().set_index("cd_setor").sort_index()

    before = run_job(awkward)
    inhabited = (
        run_sql_definition("sector_profile", awkward)
        .to_pandas()
        .query("domicilios_pp_ocupados > 0")
    )
    assert list(before.index) == sorted(inhabited.cd_setor)
    assert before.label.isna().equals(before.split == "unlabelled")
    assert before.estimate.between(0, upper, inclusive="neither").all()

    tables = make_dirty_tables()
    held_out = set(before.index[before.split == "test"])
    tables[table] = [
        {**row, variable: "7777"} if row.get(key) in held_out else row
        for row in tables[table]
    ]
    after = run_job(write_tables(tmp_path, **tables))
    assert after.split.equals(before.split) and not after.label.equals(before.label)
    np.testing.assert_allclose(after.estimate, before.estimate, rtol=1e-9)


def test_models_handle_zero_variance_features(spark, tmp_path):
    measures = {"pop_total": 90, "domicilios_pp_ocupados": 30}
    measures |= {"responsaveis_domicilio": 30, "renda_media_responsavel": 1500}
    measures |= {
        "esgoto_rede_geral": 3,
        "alf_15mais_sabe_ler": 70,
        "alf_15mais_nao_sabe_ler": 7,
    }
    folder = write_census(
        tmp_path, [make_sector(f"S{n}", cd_mun=n % 3, **measures) for n in range(9)]
    )
    assert recenso.vulnerability_pca(spark, folder).count() == 0
    assert [
        row.distance for row in recenso.similar_neighbourhoods(spark, folder).collect()
    ] == [0] * 6
    assert [row[1:] for row in recenso.sector_typology(spark, folder).collect()] == [
        (1, 0)
    ] * 9
    assert [
        row.predicted for row in recenso.income_prediction(spark, folder).collect()
    ] == pytest.approx([1500] * 9)
    assert [
        row.probability for row in recenso.sewer_gap_classifier(spark, folder).collect()
    ] == [1] * 9


def test_models_handle_double_overflow(spark, tmp_path):
    measures = {
        "pop_total": 90,
        "domicilios_pp_ocupados": 30,
        "responsaveis_domicilio": 30,
        "alf_15mais_sabe_ler": 70,
    }
    varying_columns = (
        "cd_mun",
        "renda_media_responsavel",
        "esgoto_rede_geral",
        "alf_15mais_nao_sabe_ler",
    )
    sectors = [
        make_sector(f"S{n}", **measures, **dict.fromkeys(varying_columns, n))
        for n in range(1, 8)
    ]
    sectors[0] |= {"renda_media_responsavel": "1e308", "area_km2": "1e-320"}
    folder = write_census(tmp_path, sectors)
    for job, expected_count in (
        (recenso.similar_neighbourhoods, 35),
        (recenso.sector_typology, 7),
    ):
        assert (
            np.isfinite(job(spark, folder).toPandas().distance).sum() == expected_count
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sectors = (
        run_sql_definition("sector_profile", folder)
        .to_pandas()
        .fillna({"cd_uf": "none"})
    )
    sectors = sectors.query("renda_media_responsavel > 0")
    rows = recenso.approx_income_quantiles(spark, folder).collect()
    assert (
        len({row[:3] for row in rows}) == len(rows) == 6 * (sectors.cd_uf.nunique() + 1)
    )
    for row in rows:
        incomes = sectors.renda_media_responsavel[
            (sectors.cd_uf == (row.cd_uf or "none")) | (row.level == "pais")
        ]
        min_rank = (incomes < row.income).sum() + 1
        max_rank = (incomes <= row.income).sum()
        tolerance = len(incomes) / 1000 + 1
        assert row.qtd_setores == len(incomes) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(incomes) * row.percent / 100
            <= max_rank + tolerance
        )


def test_approx_distinct_territories_is_exact_at_low_cardinality(spark, folder):
    exact_query = """
        SELECT if(grouping(cd_uf) = 1, 'pais', 'uf'), cd_uf, count(*), count(DISTINCT nullif(cd_setor, '')),
            count(DISTINCT (cd_mun, cd_bairro)) FILTER (cd_mun <> '' AND cd_bairro <> '')
        FROM stg_setores_br GROUP BY ROLLUP (cd_uf)"""
    expected = {tuple(row.values()) for row in run_sql(exact_query, folder).to_pylist()}
    assert (
        set(map(tuple, recenso.approx_distinct_territories(spark, folder).collect()))
        == expected
    )


def test_approx_distinct_territories_is_accurate_and_ignores_duplicates_at_high_cardinality(
    spark, tmp_path
):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "string(id) AS cd_setor",
        "IF(id < 200000, '31', NULL) AS cd_uf",
        "'M' AS cd_mun",
        "IF(id < 50000, string(id), '') AS cd_bairro",
    )
    estimates = []
    for name, input_df in (
        ("once", df),
        ("repeated", df.union(df.sample(0.5, 1)).repartition(7)),
    ):
        input_df.write.parquet(str(tmp_path / name / "stg_setores_br.parquet"))
        result = recenso.approx_distinct_territories(
            spark, str(tmp_path / name)
        ).orderBy("level", "cd_uf")
        estimates.append([count for row in result.collect() for count in row[3:]])
    assert (
        estimates[0]
        == estimates[1]
        == pytest.approx([300_000, 50_000, 100_000, 0, 200_000, 50_000], rel=0.03)
    )
