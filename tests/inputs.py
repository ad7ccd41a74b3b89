"""Builders for test input tables and files. All locations, values and data quality issues are synthetic."""

import io
import random
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from recenso.catalog import (
    DEFAULT_MUNICIPALITY,
    DATA_DICTIONARY,
    EARNINGS,
    SOURCES,
    TERRITORY,
    get_required_columns,
    get_source_variables,
)

_INSTANT = pa.timestamp("us", "UTC")
SCHEMAS = {
    source.table: dict.fromkeys([*get_required_columns(source), "nota"], pa.string())
    for source in SOURCES
}
SCHEMAS["renda_revisoes"] = {
    "id_revisao": pa.int64(),
    "cd_setor": pa.string(),
    "operacao": pa.string(),
    "publicado_em": _INSTANT,
    "recebido_em": _INSTANT,
    **{variable.code: pa.string() for variable in get_source_variables(EARNINGS)},
}
SCHEMAS["entregas"] = {
    "id_entrega": pa.int64(),
    "tabela": pa.string(),
    "arquivo": pa.string(),
    "tipo": pa.string(),
    "recebido_em": _INSTANT,
    "conteudo": pa.binary(),
}

# Missing, malformed and inconsistently formatted values typical of spreadsheet exports.
DIRTY_CELLS = [
    None,
    *"| |X|x|-|0|-0|-3|+7| 12 |12.5|12,0|1e2|12d|1.234,5|NaN".split("|"),
]


def add_part(base_dir: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a table. Columns missing from a row are null."""
    table_dir = Path(base_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table])),
        table_dir / f"part-{index:03d}.parquet",
    )


def write_tables(base_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for table in SCHEMAS:
        add_part(base_dir, table, tables.get(table, []))
    return str(base_dir)


def make_sector(sector_code: str | None, **overrides: object) -> dict:
    """Build a denormalised sector row with territory columns and measures keyed by their model names."""
    codes = {
        "cd_mun": DEFAULT_MUNICIPALITY,
        "cd_subdist": "R1",
        "cd_bairro": "B1",
        "cd_uf": "31",
    }
    names = {
        "nm_mun": "Cidade",
        "nm_subdist": "Norte",
        "nm_bairro": "Alfa",
        "nm_uf": "Estado",
    }
    row = {
        "cd_setor": sector_code,
        **codes,
        **names,
        "situacao": "Urbana",
        "area_km2": "1",
        **overrides,
    }
    return {
        column: None if value is None else str(value) for column, value in row.items()
    }


def make_staging_tables(sectors: Iterable[dict]) -> dict[str, list[dict]]:
    """Split sectors into staging tables. A measure table gets a row only if the sector has one of its measures."""
    tables = defaultdict(list)
    for row in sectors:
        tables[TERRITORY.table].append(
            {column: row[column] for column in get_required_columns(TERRITORY)}
        )
        for source in SOURCES:
            measures = {
                variable.code: row[variable.name]
                for variable in get_source_variables(source)
                if variable.name in row
            }
            if measures:
                tables[source.table].append({source.key: row["cd_setor"], **measures})
    return tables


def write_census(base_dir: Path, sectors: Iterable[dict]) -> str:
    return write_tables(base_dir, **make_staging_tables(sectors))


def timestamp_at_hour(hour_offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour_offset)


def make_revision(
    revision_id: int,
    sector_code: str | None,
    published_hour: float | None,
    income: object = None,
    **overrides: object,
) -> dict:
    """Build an upsert with ten household heads and the given mean income, or a delete if `income` is None."""
    upsert = {"operacao": "upsert", "v06001": "10", "v06004": str(income)}
    payload = {"operacao": "delete"} if income is None else upsert
    timestamps = {
        "publicado_em": (
            None if published_hour is None else timestamp_at_hour(published_hour)
        ),
        "recebido_em": timestamp_at_hour((published_hour or 0) + 1),
    }
    return {
        "id_revisao": revision_id,
        "cd_setor": sector_code,
        **timestamps,
        **payload,
        **overrides,
    }


def make_delivery(
    delivery_id: int,
    content: bytes | None,
    file_type: str | None = "csv",
    **overrides: object,
) -> dict:
    metadata = {
        "tabela": "stg_domicilio1",
        "arquivo": "Extrato.csv",
        "recebido_em": timestamp_at_hour(delivery_id),
    }
    return {
        "id_entrega": delivery_id,
        "tipo": file_type,
        "conteudo": content,
        **metadata,
        **overrides,
    }


def make_zip(members: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate a small census with many data quality issues, municipality skew and one heavily revised sector."""
    rng = random.Random(seed)

    def maybe_corrupt(value: object, *dirty_values: object) -> object:
        return rng.choice(dirty_values) if rng.random() < 0.08 else value

    def generate_territory() -> dict:
        municipality = rng.choice(
            [DEFAULT_MUNICIPALITY] * 4 + ["1100015", "1100023", "2200053", "3106200 "]
        )
        subdistrict = rng.randrange(6)
        neighbourhood = rng.randrange(3)
        return {
            "cd_mun": maybe_corrupt(municipality, None, "", "9900001"),
            "cd_uf": (
                None
                if municipality == "2200053"
                else maybe_corrupt(municipality[:2], None)
            ),
            "nm_mun": (
                ""
                if municipality == "1100023"
                else maybe_corrupt("Cidade", "CIDADE", ' Cidade, "a" ', None)
            ),
            "cd_subdist": maybe_corrupt(f"R{subdistrict}", None, "", " "),
            "nm_subdist": maybe_corrupt(
                f"Regional {subdistrict % 5}",
                None,
                "",
                "Ágata",
                "duas\r\nlinhas",
                "\U0001f3d8",
            ),
            "cd_bairro": maybe_corrupt(
                f"B{2 * subdistrict + neighbourhood}", None, "", " "
            ),
            "nm_bairro": maybe_corrupt(
                f"Bairro {neighbourhood % 2}", None, "", "Ａlfa", "bairro\\"
            ),
            "situacao": maybe_corrupt(
                rng.choice(["Urbana", "Rural"]), None, "", " RURAL ", "Outra"
            ),
            "area_km2": maybe_corrupt(
                str(rng.randrange(1, 200) / 16).replace(".", ","), *DIRTY_CELLS
            ),
        }

    def generate_measures() -> dict:
        measures = {variable.name: rng.randrange(40) for variable in DATA_DICTIONARY}
        measures["domicilios_pp_ocupados"] = rng.randrange(5, 90)
        measures["renda_media_responsavel"] = str(
            int(rng.lognormvariate(5, 1.2)) * 12.25
        ).replace(".", ",")
        return {
            name: maybe_corrupt(value, value, *DIRTY_CELLS)
            for name, value in measures.items()
        }

    sectors = [
        make_sector(
            maybe_corrupt(f"S{i:03d}", None, "", "S001 "),
            **generate_territory(),
            **generate_measures(),
        )
        for i in range(600)
    ]
    # Two neighbourhoods whose concatenated codes collide on one id, with one sector in each and one in both.
    id_collisions = [
        ("T1", "a|b", "c"),
        ("T2", "a", "b|c"),
        ("T3", "a|b", "c"),
        ("T3", "a", "b|c"),
    ]
    for sector_code, neighbourhood, subdistrict in id_collisions:
        sectors.append(
            make_sector(
                sector_code,
                cd_mun="1100015",
                cd_bairro=neighbourhood,
                cd_subdist=subdistrict,
                **generate_measures(),
            )
        )
    sectors += [make_sector("71"), make_sector("72")]
    reissued_tables = make_staging_tables(
        make_sector(f"S{i:03d}", **generate_territory(), **generate_measures())
        for i in range(500, 640)
    )

    tables = {}
    for table, rows in make_staging_tables(sectors).items():
        sampled_rows = [
            row for row in rows if table == TERRITORY.table or rng.random() < 0.95
        ]
        duplicates = [{**row, "nota": "again"} for row in rng.sample(sampled_rows, 40)]
        tables[table] = (
            sampled_rows
            + duplicates
            + rng.sample(reissued_tables[table], 25)
            + [sampled_rows[7]] * 30
            + [{}]
        )
        rng.shuffle(tables[table])
    tables["stg_domicilio3"] = [
        {"setor": sector_code}
        for sector_code in ("S999", "S999", "", None, "71", " 71", "72.0", "72P")
    ]

    revisions = []
    for revision_id in rng.sample(range(1000), 300):
        sector_code = rng.choice(
            [
                "S010",
                f"S{rng.randrange(620):03d}",
                maybe_corrupt(f"S{rng.randrange(40):03d}", None, ""),
            ]
        )
        row = make_revision(
            revision_id,
            sector_code,
            maybe_corrupt(rng.randrange(120), None),
            rng.choice([None, 800, 950.5, 7000, "X"]),
        )
        row |= {
            "operacao": maybe_corrupt(row["operacao"], None, "UPSERT"),
            "recebido_em": timestamp_at_hour(rng.randrange(160)),
        }
        revisions += [row] * rng.choice([1, 1, 2])
    return {**tables, "renda_revisoes": revisions}
