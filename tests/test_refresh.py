"""End-to-end tests of the load jobs, using a census small enough to verify by hand."""

import csv
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import recenso
from recenso.catalog import (
    DEMOGRAPHY,
    MODEL,
    PLAIN_CSV,
    SERVICES,
    SOURCES,
    get_required_columns,
)
from recenso.model.municipal import register_views
from recenso.plans.load.national import read_municipality
from recenso.sources.tables import as_declared, read_table
from tests.inputs import (
    add_part,
    make_delivery,
    make_sector,
    make_staging_tables,
    write_census,
    write_tables,
    make_zip,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_export,
    final_plan,
    collect_rows,
)

MEASURES = (
    "pop_total",
    "responsaveis_domicilio",
    "renda_media_responsavel",
    "renda_mediana_responsavel",
    "alf_15mais_sabe_ler",
    "alf_15mais_nao_sabe_ler",
    "domicilios_pp_ocupados",
    "esgoto_rede_geral",
)
SOUTH = {"cd_subdist": "R2", "nm_subdist": "Sul"}
BETA = {**SOUTH, "cd_bairro": "B2", "nm_bairro": "Beta"}


def make_measures(*values):
    return dict(zip(MEASURES, values))


TOWN_SECTORS = [
    make_sector(
        "S1", area_km2="0,5", **make_measures(100, 10, 1000, 800, 90, 10, 10, 5)
    ),
    make_sector(
        "S2", area_km2="1,5", **make_measures(300, 30, 2000, 1200, 190, 10, 30, 27)
    ),
    make_sector(
        "S3", **SOUTH, **make_measures(500, 20, "3000,5", 2000, 100, 0, 25, 25)
    ),
    make_sector(
        "S4",
        **BETA,
        area_km2="0,25",
        **make_measures(200, 50, 900, 900, 80, 20, 50, 30),
    ),
    make_sector("S4", **BETA, area_km2="0,75"),
    make_sector(
        "S5", cd_subdist="", nm_subdist="", cd_bairro="", nm_bairro="", area_km2="X"
    ),
    make_sector(
        "S6",
        **SOUTH,
        cd_bairro="B3",
        nm_bairro="Gama",
        area_km2="0",
        **make_measures(*"XXXXXX", 10),
    ),
    make_sector("", cd_bairro="B4", nm_bairro="Delta"),
    make_sector(
        "S9",
        cd_mun="9999999",
        area_km2="-1",
        **make_measures(999, 99, 9999, 999, 99, 9, 99, 99),
    ),
]


def write_source_files(folder, sectors, without=None):
    """Write the seven source files as published: semicolon-delimited, upper-case headers, zipped except for territory."""
    folder.mkdir(exist_ok=True)
    tables = make_staging_tables(sectors)
    for source in SOURCES:
        columns = [
            column for column in get_required_columns(source) if column != without
        ]
        buffer = io.StringIO()
        records = [
            [row.get(column) for column in columns] for row in tables[source.table]
        ]
        csv.writer(buffer, delimiter=";").writerows(
            [[column.upper() for column in columns], *records]
        )
        content = buffer.getvalue().encode()
        path = folder / source.file_name
        if source.kind == PLAIN_CSV:
            path.write_bytes(content)
        else:
            path.with_suffix(".zip").write_bytes(
                make_zip({f"csv/{source.file_name}": content})
            )
    return str(folder)


@pytest.fixture
def refresh(spark, tmp_path):
    """Return a function that runs a full refresh of the given sectors, reusing the same directories on each call."""

    def run_refresh(sectors, without=None, **options):
        folders = {
            "warehouse": str(tmp_path / "warehouse"),
            "output_dir": str(tmp_path),
        }
        source_dir = write_source_files(tmp_path / "raw", sectors, without)
        result = recenso.full_refresh(spark, source_dir, **folders, **options)
        return {row.product: row.registros for row in result.collect()}

    return run_refresh


def read_export_lines(folder, name):
    return [",".join(record) for record in read_export(folder, name)]


def test_full_refresh_overwrites_all_products_only_for_valid_input(
    spark, refresh, tmp_path
):
    refresh(
        [
            *TOWN_SECTORS,
            make_sector(
                "S7", nm_subdist="Antiga", cd_subdist="R7", **make_measures(*[50] * 8)
            ),
        ]
    )
    counts = refresh(TOWN_SECTORS)
    assert list(counts.values()) == [
        9,
        6,
        6,
        5,
        0,
        6,
        6,
        1,
        3,
        6,
        6,
        5,
        5,
        5,
        5,
        8,
        7,
        4,
        3,
        3,
        3,
        2,
        3,
    ]

    aborted_counts = refresh([*TOWN_SECTORS, make_sector("S1", pop_total=100)])
    assert list(aborted_counts.values()) == [10, 7, 6, 5, 0, 6, 6] + [None] * 16

    checks_dir = tmp_path / "checks"
    queries_dir = tmp_path / "queries"
    assert dict(read_export(checks_dir, "contagem_tabelas")[1:]) == {
        table.name: str(counts[table.name]) for table in MODEL
    }
    assert dict(read_export(checks_dir, "contagem_staging")[1:]) == {
        source.table: str(counts[source.table]) for source in SOURCES
    }
    assert read_export_lines(checks_dir, "setores_sem_dados") == [
        "cd_setor,nm_bairro,nm_regional,indicador_sem_dados",
        "S5,Sem bairro informado,Sem regional informada,indicador_alfabetizacao",
        "S5,Sem bairro informado,Sem regional informada,indicador_populacao",
        "S5,Sem bairro informado,Sem regional informada,indicador_renda",
        "S5,Sem bairro informado,Sem regional informada,indicador_saneamento",
    ]
    assert read_export_lines(queries_dir, "populacao_por_regional") == [
        "nm_regional,qtd_bairros,qtd_setores,pop_total,area_km2_total,densidade_demografica",
        "Sul,3,3,700,1.25,560.0",
        "Norte,1,2,400,2.0,200.0",
        "Sem regional informada,1,1,,,",
    ]
    assert read_export_lines(queries_dir, "bairros_maior_densidade") == [
        "nm_regional,nm_bairro,qtd_setores,pop_total,area_km2_total,densidade_demografica",
        "Sul,Beta,1,200,0.25,800.0",
        "Sul,Alfa,1,500,1.0,500.0",
        "Norte,Alfa,2,400,2.0,200.0",
    ]
    assert read_export_lines(queries_dir, "desigualdade_bairros") == [
        "nm_regional,nm_bairro,renda_media_ponderada,renda_mediana_bairro,razao_media_mediana",
        "Norte,Alfa,1750.0,1000.0,1.75",
        "Sul,Alfa,3000.5,2000.0,1.50025",
        "Sul,Beta,900.0,900.0,1.0",
    ]
    assert read_export_lines(queries_dir, "saneamento_renda") == [
        "nm_regional,nm_bairro,perc_esgoto,renda_media_bairro",
        "Sul,Beta,60.0,900.0",
        "Norte,Alfa,80.0,1750.0",
    ]
    assert read_export_lines(queries_dir, "vulnerabilidade") == [
        "nm_regional,nm_bairro,renda_media,perc_esgoto,perc_analfabetismo,indice_vulnerabilidade",
        "Sul,Beta,900.0,60.0,20.0,3.02",
        "Norte,Alfa,1750.0,80.0,6.67,-0.09",
        "Sul,Alfa,3000.5,100.0,0.0,-2.93",
    ]
    for table in MODEL:
        stored_df = read_table(spark, str(tmp_path / "warehouse"), table.name)
        assert (tuple(stored_df.dtypes), stored_df.count()) == (
            table.columns,
            counts[table.name],
        )
    register_views(spark, str(tmp_path / "warehouse"))
    assert (
        spark.sql("SELECT sum(pop_total) FROM indicador_populacao").first()[0] == 1100
    )


def test_unknown_municipality_produces_empty_tables_and_header_only_exports(
    refresh, tmp_path
):
    assert (
        list(refresh(TOWN_SECTORS, municipality="o'ther").values())[7:]
        == [0] * 8 + [8, 7] + [0] * 6
    )
    assert read_export_lines(tmp_path / "queries", "saneamento_renda") == [
        "nm_regional,nm_bairro,perc_esgoto,renda_media_bairro"
    ]


def test_full_refresh_raises_on_missing_source_column(refresh):
    with pytest.raises(ValueError, match="stg_domicilio2.v00309"):
        refresh(TOWN_SECTORS, without="v00309")


def test_staging_reload_preserves_tables_on_failure_and_backs_them_up_on_success(
    spark, tmp_path
):
    warehouse = tmp_path / "warehouse"
    recenso.staging_load(
        spark, write_source_files(tmp_path / "first", TOWN_SECTORS), str(warehouse)
    )
    files_before = sorted(warehouse.rglob("*"))
    malformed_dir = write_source_files(tmp_path / "second", TOWN_SECTORS[:2])
    # Deliberately write a record with an extra field. The plain CSV takes precedence over its archive.
    (tmp_path / "second" / DEMOGRAPHY.file_name).write_bytes(
        b"cd_setor;v01006\nS1;1;2\n"
    )
    with pytest.raises(Exception, match="S1;1;2"):
        recenso.staging_load(spark, malformed_dir, str(warehouse))
    assert sorted(warehouse.rglob("*")) == files_before

    recenso.staging_load(
        spark, write_source_files(tmp_path / "third", TOWN_SECTORS[:2]), str(warehouse)
    )
    (backup_dir,) = warehouse.glob("_replaced/*")
    assert [
        read_table(spark, str(folder), DEMOGRAPHY.table).count()
        for folder in (warehouse, backup_dir)
    ] == [2, 6]


def test_model_load_preserves_existing_tables_when_one_write_fails(
    spark, tmp_path, monkeypatch
):
    def failing_as_declared(df, table):
        return as_declared(df, table).filter(
            "raise_error('disk full') IS NULL" if table == MODEL[-1] else "true"
        )

    warehouse = tmp_path / "warehouse"
    staging_dir = write_census(tmp_path, TOWN_SECTORS)
    recenso.model_load(spark, staging_dir, warehouse=str(warehouse))
    files_before = sorted(warehouse.rglob("*"))
    assert {path.stem for path in warehouse.iterdir()} == {
        table.name for table in MODEL
    }

    monkeypatch.setattr("recenso.model.municipal.as_declared", failing_as_declared)
    with pytest.raises(Exception, match="disk full"):
        recenso.model_load(spark, staging_dir, warehouse=str(warehouse))
    assert sorted(warehouse.rglob("*")) == files_before


@pytest.mark.parametrize("job", [recenso.model_load, recenso.national_refresh])
@pytest.mark.parametrize(
    ("columns", "error"),
    [(["setor", "v00111"], "stg_domicilio2.v00309"), (None, "infer schema")],
)
def test_load_fails_before_writing_on_missing_column_or_empty_directory(
    spark, tmp_path, job, columns, error
):
    tables = make_staging_tables(TOWN_SECTORS)
    for source in set(SOURCES) - {SERVICES}:
        add_part(tmp_path, source.table, tables[source.table])
    folder = tmp_path / f"{SERVICES.table}.parquet"
    folder.mkdir()
    if columns:
        pq.write_table(pa.table(dict.fromkeys(columns, ["1"])), folder / "part.parquet")
    with pytest.raises(Exception, match=error):
        job(spark, str(tmp_path), warehouse=str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_staging_load_profiles_every_stored_column(spark, tmp_path):
    sectors = [
        make_sector("001", nm_bairro=" São\n\U0001f3d8"),
        make_sector("001", nm_bairro=""),
        make_sector(None, nm_bairro='"'),
    ]
    result = recenso.staging_load(
        spark, write_source_files(tmp_path, sectors)
    ).collect()
    column_stats = {(row.tabela, row.coluna): row[2:] for row in result}
    assert len(result) == sum(len(get_required_columns(source)) for source in SOURCES)
    assert column_stats["stg_setores_br", "cd_setor"] == (3, 2, 6)
    assert column_stats["stg_setores_br", "nm_bairro"] == (3, 2, 7)
    assert column_stats["stg_domicilio2", "setor"] == (0, 0, 0)


@pytest.mark.parametrize(
    ("sectors", "violations"),
    [
        (
            [
                make_sector("S1"),
                make_sector("S1", cd_bairro="B2"),
                make_sector("S2", area_km2="-1"),
            ],
            {"setor_censitario": 3},
        ),
        ([make_sector("S1", nm_mun=None)], {"municipio": 1}),
        (
            [make_sector("S1", domicilios_pp_ocupados=1, esgoto_rede_geral=1)] * 3,
            {"indicador_saneamento": 9},
        ),
    ],
    ids=["two places and a negative area", "no name", "repeats multiply"],
)
def test_constraint_violation_blocks_all_table_writes(
    spark, tmp_path, sectors, violations
):
    warehouse = tmp_path / "warehouse"
    result = recenso.model_load(
        spark, write_census(tmp_path, sectors), warehouse=str(warehouse)
    ).collect()
    assert {
        row.tabela: row.violations for row in result if row.violations
    } == violations
    assert not any(row.written for row in result) and not warehouse.exists()


def test_row_counts_avoid_join_explosion_on_skewed_household_key(spark, tmp_path):
    tables = make_staging_tables(
        [make_sector("S1", domicilios_pp_ocupados=1, esgoto_rede_geral=1)]
    )
    staging_dir = write_tables(
        tmp_path, **{table: rows * 100_000 for table, rows in tables.items()}
    )
    assert (
        dict(recenso.model_row_counts(spark, staging_dir).collect())[
            "indicador_saneamento"
        ]
        == 10**10
    )


def test_invalid_table_is_returned_without_overwriting_stored_table(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    valid_dir = write_census(
        tmp_path / "good",
        [make_sector("S1", area_km2="9,5"), make_sector("S1", area_km2="10,2")],
    )
    invalid_dir = write_census(tmp_path / "bad", [make_sector("S2", area_km2="-1")])
    recenso.dim_setor(spark, valid_dir, warehouse=warehouse)
    assert_same_rows(
        recenso.dim_setor(spark, invalid_dir, warehouse=warehouse),
        [("S2", "B1|R1", "Urbana", -1.0)],
    )
    assert_same_rows(
        read_table(spark, warehouse, "setor_censitario"),
        [("S1", "B1|R1", "Urbana", 10.2)],
    )


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("job", ["fact_saneamento", "sanitation_vs_income"])
def test_results_match_sql_when_municipality_exceeds_broadcast_limit(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr("recenso.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(
        getattr(recenso, job)(spark, awkward), run_sql_definition(job, awkward)
    )


def test_national_refresh_writes_products_and_removes_stale_rows(
    spark, awkward, tmp_path
):
    warehouse = str(tmp_path / "warehouse")
    recenso.national_refresh(spark, awkward, warehouse, str(tmp_path))
    assert_same_rows(
        read_table(spark, warehouse, "sector_profile").drop("shard"),
        run_sql_definition("sector_profile", awkward),
    )
    assert_same_rows(
        read_table(spark, warehouse, "model_quarantine"),
        run_sql_definition("model_quarantine", awkward),
    )
    for name in ("national_densest_neighbourhoods", "national_vulnerability_index"):
        expected = run_sql_definition(name, awkward)
        header, *records = read_export(tmp_path, name)
        assert (header, len(records)) == (expected.schema.names, expected.num_rows)

    for part_file in tmp_path.glob("warehouse/sector_profile.parquet/*/*.parquet"):
        codes = pq.read_table(part_file)["cd_municipio"].to_pylist()
        assert codes == sorted(codes)
    padded_code_df = read_municipality(spark, warehouse, "3106200 ")
    assert_same_rows(
        padded_code_df,
        recenso.sector_profile(spark, awkward).filter("cd_municipio = '3106200 '"),
    )
    assert "PartitionFilters: [isnotnull(shard" in final_plan(
        padded_code_df
    ) and "EqualTo(cd_municipio" in final_plan(padded_code_df)

    result = recenso.national_refresh(
        spark, write_census(tmp_path / "town", TOWN_SECTORS), warehouse, str(tmp_path)
    )
    assert {row.cd_municipio for row in result.collect()} == {"3106200"}
    assert read_municipality(spark, warehouse, "1100015").count() == 0


def test_quarantine_stores_source_rows_for_each_rejection(spark, tmp_path):
    sectors = [
        *[make_sector("clash", pop_total=count) for count in ("1", "1.0", "2")],
        *[make_sector("same", pop_total=count) for count in ("1", "1.0")],
        make_sector("moved", pop_total=1),
        make_sector("moved", pop_total=2, cd_mun="1100015"),
    ]
    warehouse = str(tmp_path / "warehouse")
    result = recenso.model_quarantine(spark, write_census(tmp_path, sectors), warehouse)
    expected = [
        ("indicador_populacao", "clash", "conflicting_values", 2),
        ("setor_censitario", "moved", "several_places", 2),
    ]
    assert_same_rows(result, expected)
    source_rows = [
        json.loads(row.source_row)
        for row in read_table(spark, warehouse, "quarantined_rows").collect()
    ]
    assert sorted(row.get("v01006") or row["cd_mun"] for row in source_rows) == [
        "1",
        "1.0",
        "1100015",
        "2",
        "3106200",
    ]


def test_guarded_reload_reports_all_missing_columns_without_writing(
    spark, tmp_path, caplog
):
    warehouse = tmp_path / "warehouse"

    def run_reload(name, sectors, without=None):
        source_dir = write_source_files(tmp_path / name, sectors, without)
        result = recenso.guarded_reload(spark, source_dir, warehouse=str(warehouse))
        return {row[:2]: row[2:] for row in result.collect()}

    first_report = run_reload("first", TOWN_SECTORS, without="cd_setor")
    assert (
        len(first_report) == 51
        and sum(not present for present, *_ in first_report.values()) == 5
    )
    assert {row[1:] for row in first_report.values()} == {
        (False, None, None)
    } and caplog.text.count(".cd_setor") == 5

    assert run_reload("second", TOWN_SECTORS)["stg_domicilio2", "v00309"] == (
        True,
        True,
        5,
        36,
    )
    files_before = sorted(warehouse.rglob("*"))
    assert run_reload("third", TOWN_SECTORS[:1], without="v00309")[
        "stg_domicilio2", "v00309"
    ] == (False, False, 5, 36)
    with pytest.raises(FileNotFoundError):
        recenso.guarded_reload(spark, str(tmp_path), warehouse=str(warehouse))
    assert sorted(warehouse.rglob("*")) == files_before


@pytest.mark.usefixtures("cluster_plans")
def test_named_reports_are_overwritten_as_single_sorted_files_despite_violations(
    spark, awkward, tmp_path
):
    def publish_and_verify(municipality):
        result = recenso.named_report_files(spark, awkward, municipality, str(tmp_path))
        files = [path for path in tmp_path.rglob("*") if path.is_file()]
        text_by_path = {
            str(path.relative_to(tmp_path)): path.read_bytes().decode()
            for path in files
        }
        records = {
            path: list(csv.reader(io.StringIO(text, newline=""), strict=True))
            for path, text in text_by_path.items()
        }
        numbered_rows = [
            (path, line_no, row)
            for path, rows in records.items()
            for line_no, row in enumerate(rows)
        ]
        expected_rows = [
            (path, line_no, [cell or None for cell in row])
            for path, line_no, row in numbered_rows
        ]
        assert len(files) == 8
        assert_same_rows(result.drop("sort_value"), expected_rows)
        return result.orderBy("line_no").collect(), records

    rows, records = publish_and_verify("3106200")
    assert_same_rows(
        records["checks/setores_sem_dados.csv"][1:],
        collect_rows(run_sql_definition("sectors_missing_data", awkward)),
    )
    for product, job, column, descending in [
        ("vulnerabilidade", "vulnerability_index", "indice_vulnerabilidade", True),
        ("saneamento_renda", "sanitation_vs_income", "perc_esgoto", False),
        ("populacao_por_regional", "population_by_regional", "pop_total", True),
    ]:
        path, expected = f"queries/{product}.csv", run_sql_definition(job, awkward)
        expected_values = sorted(
            expected[column].drop_null().to_pylist(), reverse=descending
        )
        assert records[path][0] == expected.column_names
        actual_values = [row.sort_value for row in rows if row.path == path]
        assert actual_values == pytest.approx(
            [None, *expected_values, *[None] * expected[column].null_count]
        )
    assert sorted(map(len, publish_and_verify("absent")[1].values())) == [1] * 6 + [
        8,
        9,
    ]


def test_delivery_refresh_updates_national_products_and_lists_only_changed_sectors(
    spark, tmp_path
):
    territory_csv = (
        "cd_setor;cd_mun;cd_uf;nm_uf;nm_mun;cd_subdist;cd_bairro;nm_bairro;area_km2\n"
    )
    territory_csv += "S8;3106200;31;Estado;Cidade;R2;B2;Abeta;1\nS6;3106200;31;Estado;Cidade;R2;B3;Gama;-1\n"
    deliveries = [
        make_delivery(1, territory_csv.encode(), tabela="stg_setores_br"),
        make_delivery(2, b"cd_setor;v00001\nS1;10.0\nS2;31\nS5;\n"),
        make_delivery(3, b"cd_setor;v00001\nS3;1;ragged\n"),
    ]
    staging_dir = write_tables(
        tmp_path / "census", **make_staging_tables(TOWN_SECTORS), entregas=deliveries
    )
    municipality = "3106200"
    warehouse = str(tmp_path / "warehouse")
    expected = [
        ("S2", "changed", ["domicilios_pp_ocupados"], municipality, municipality),
        ("S4", "changed", ["nm_bairro"], municipality, municipality),
        ("S5", "changed", ["has_saneamento"], municipality, municipality),
        ("S6", "removed", [], municipality, None),
        ("S8", "added", [], None, municipality),
    ]
    for _ in range(2):
        assert_same_rows(
            recenso.delivery_refresh(
                spark, staging_dir, None, warehouse, str(tmp_path)
            ),
            expected,
        )
    assert [record[0] for record in read_export(tmp_path, "changed_sectors")[1:]] == [
        row[0] for row in expected
    ]
    assert read_export(tmp_path, "rejected_deliveries")[1][0] == "3"
    assert "Abeta" in {
        record[3] for record in read_export(tmp_path, "national_vulnerability_index")
    }
