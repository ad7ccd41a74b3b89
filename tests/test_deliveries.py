"""Tests for the delivery jobs against a character-by-character reference CSV parser."""

import io
import random
import zipfile
from collections import defaultdict
from pathlib import Path, PurePosixPath

import pyarrow.parquet as pq
import pytest

import recenso
from recenso.catalog import SOURCES
from recenso.plans.updates.deliveries import accepted_deliveries_table
from recenso.sources.deliveries import LARGE_DELIVERY_RECORDS
from recenso.sources.tables import read_table
from tests.inputs import (
    add_part,
    make_delivery,
    timestamp_at_hour,
    write_tables,
    make_zip,
)
from tests.support import assert_same_rows, read_export


def parse_csv(content):
    """Parse CSV bytes into records, header first. Return None if the content is malformed."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    delimiter = max(
        ";,\t", key=text.replace("\r\n", "\n").lstrip("\n").partition("\n")[0].count
    )
    records, pos = [], 0

    def consume(*tokens):
        nonlocal pos
        matched = next((token for token in tokens if text.startswith(token, pos)), "")
        pos += len(matched)
        return matched

    while pos < len(text):
        if consume("\n", "\r\n"):
            continue
        cells = []
        while not cells or consume(delimiter):
            cell, in_quotes = "", bool(consume('"'))
            while pos < len(text) and (
                in_quotes or not text.startswith((delimiter, "\n", "\r\n"), pos)
            ):
                token = consume('""', text[pos]) if in_quotes else consume(text[pos])
                if in_quotes and token == '"':
                    in_quotes = False
                else:
                    cell += token[0]
            if in_quotes:
                return None
            cells.append(cell)
        records.append(cells)
    return records if len(set(map(len, records))) == 1 else None


def inspect_delivery(row):
    """Return the expected (status, member, candidates, records) for a delivery."""
    content, member = row["conteudo"], None
    if row["tipo"] not in ("csv", "csv_zip") or not content:
        return (
            "empty" if row["tipo"] in ("csv", "csv_zip") else "unsupported_kind",
            None,
            None,
            None,
        )
    if row["tipo"] == "csv_zip":
        if not zipfile.is_zipfile(io.BytesIO(content)):
            return "bad_archive", None, None, None
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = sorted(
            name for name in archive.namelist() if name[-4:].lower() == ".csv"
        )
        key_fns = (
            lambda path: path.name,
            lambda path: path.name.lower(),
            lambda path: path.stem.lower(),
        )
        target = PurePosixPath(row["arquivo"])
        member = next(
            (
                name
                for key_fn in key_fns
                for name in names
                if key_fn(PurePosixPath(name)) == key_fn(target)
            ),
            None,
        )
        if member is None:
            return (
                ("no_match", None, names, None)
                if names
                else ("no_csv", None, None, None)
            )
        content = archive.read(member)
    records = parse_csv(content)
    return "ok" if records else "bad_csv", member, None, records


def read(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet"))


def expected_inspections(folder):
    return [
        (row, *inspect_delivery(row)) for row in read(folder, "entregas").to_pylist()
    ]


def make_edge_case_deliveries():
    # Synthetic files, many of them intentionally corrupted.
    valid_csv = b"CD_setor;V00001\nS1;10\n"
    files = [
        (valid_csv, "CSV"),
        (None, None),
        (None, "csv"),
        (b"", "csv_zip"),
        (valid_csv, "csv_zip"),
        (make_zip({"Extrato.csv": valid_csv})[:-30], "csv_zip"),
        (make_zip({"Extrato.csv/": b"", "leiame.txt": b"x"}), "csv_zip"),
        (
            make_zip({"é.csv": valid_csv, "z/Extrato_20250301.csv": valid_csv}),
            "csv_zip",
        ),
        (
            make_zip(
                {"EXTRATO.CSV": b'"', "b/Extrato.csv": b'"', "a/Extrato.csv": valid_csv}
            ),
            "csv_zip",
        ),
        (make_zip({"extrato.csv": b""}), "csv_zip"),
        (b"\xef\xbb\xbf", "csv"),
        (b"a;b\n1;revis\xe3o\n", "csv"),
        (b"a\n\xed\xa0\x80\n", "csv"),
        (
            b'\xef\xbb\xbf\r\n"v00001","x","CD_SETOR","V00001"\r\n\r\n"5","a""b\r\nc","S2","6"\r\n,,,\r\n7,a"b\\,S3,',
            "csv",
        ),
        (b'cd_setor\tnota\nS4\t"' + b'long ""text""\n' * 30_000 + b'"\nS5\t\n', "csv"),
        (
            b"cd_setor;v00001\n"
            + b"".join(b'"S8";%d\n' % n for n in range(LARGE_DELIVERY_RECORDS + 1)),
            "csv",
        ),
    ]
    rng = random.Random(10)
    tokens = [
        "a",
        "ç",
        " ",
        ";",
        ";",
        ",",
        "\t",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "$1",
    ]
    files += [
        ("".join(rng.choices(tokens, k=rng.randrange(1, 12))).encode(), "csv")
        for _ in range(1500)
    ]
    return [
        make_delivery(delivery_id, content, kind)
        for delivery_id, (content, kind) in enumerate(files)
    ]


@pytest.fixture(scope="module", params=["sample", "unruly"])
def folder(request, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    staging_rows = [
        {"cd_setor": "S1", "v00001": "10", "nota": ""},
        {"cd_setor": "S2", "v00001": "5"},
        {"cd_setor": "S2"},
        {},
    ]
    conflicting_deliveries = [
        make_delivery(
            9001, b"cd_setor;v00001\nS6;1\nS7;1\n", recebido_em=timestamp_at_hour(2)
        ),
        make_delivery(
            9002, b"cd_setor;v00001\nS6;3\nS6;2\n", recebido_em=timestamp_at_hour(2)
        ),
        make_delivery(
            9003, b"cd_setor;v00001\nS7;4\n", recebido_em=timestamp_at_hour(1)
        ),
        make_delivery(9004, b"cd_setor;v00001\nS7;5\n", tabela="stg_outra"),
    ]
    deliveries = make_edge_case_deliveries() + conflicting_deliveries
    return write_tables(
        tmp_path_factory.mktemp("unruly"),
        entregas=deliveries,
        stg_domicilio1=staging_rows * 2,
    )


def test_intake_matches_reference_and_reports_rejections(spark, folder, tmp_path):
    expected = [
        (
            row["id_entrega"],
            row["tabela"],
            status,
            member,
            candidates,
            len(records) - 1 if records else None,
        )
        for row, status, member, candidates, records in expected_inspections(folder)
    ]
    assert_same_rows(
        recenso.delivery_intake(spark, folder, output_dir=str(tmp_path)), expected
    )
    rejected = [
        (int(record[0]), record[3])
        for record in read_export(tmp_path, "rejected_deliveries")[1:]
    ]
    assert rejected == sorted((row[0], row[2]) for row in expected if row[2] != "ok")


@pytest.mark.parametrize(
    ("job", "kind"), [(recenso.csv_text_scan, "csv"), (recenso.zip_csv_scan, "csv_zip")]
)
def test_scans_match_reference_parser(spark, folder, tmp_path, job, kind):
    files = [
        (row, member, records)
        for row, _, member, _, records in expected_inspections(folder)
        if row["tipo"] == kind
    ]
    expected = [
        (
            row["id_entrega"],
            *([member] if member else []),
            record_no,
            cell_no,
            name,
            cell or None,
        )
        for row, member, records in files
        for record_no, record in enumerate((records or [])[1:], 1)
        for cell_no, (name, cell) in enumerate(zip(records[0], record), 1)
    ]
    assert_same_rows(job(spark, folder, str(tmp_path)), expected)
    assert len(read_export(tmp_path, "rejected_deliveries")) - 1 == sum(
        records is None for *_, records in files
    )


def test_merge_upserts_latest_record_per_key(spark, folder, tmp_path):
    files = sorted(
        expected_inspections(folder),
        key=lambda file: (file[0]["recebido_em"], file[0]["id_entrega"]),
    )
    recenso.delivery_merge(spark, folder, warehouse=str(tmp_path))
    result = recenso.delivery_merge(spark, folder, warehouse=str(tmp_path))

    expected_changes = []
    for source in SOURCES:
        table, latest_by_key, staged_by_key = (
            read(folder, source.table),
            {},
            defaultdict(list),
        )
        for row, *_, records in files:
            for record in (
                records[1:] if records and row["tabela"] == source.table else []
            ):
                cells = dict(
                    reversed(
                        [(name.lower(), cell) for name, cell in zip(records[0], record)]
                    )
                )
                values = tuple(
                    cells.get(column) or None for column in table.column_names
                )
                latest_by_key[values[0]] = row["id_entrega"], values
        latest_by_key.pop(None, None)
        for row in table.to_pylist():
            staged_by_key[row[source.key]].append(tuple(row.values()))
        for key, (delivery_id, values) in latest_by_key.items():
            matches = [
                tuple(cell or None for cell in row) == values
                for row in staged_by_key[key]
            ]
            action = (
                ("unchanged" if all(matches) else "updated") if matches else "inserted"
            )
            expected_changes.append(
                (source.table, key, delivery_id, len(matches), action)
            )
            staged_by_key[key] = [values]
        merged_df = read_table(spark, str(tmp_path), source.table)
        assert merged_df.columns == table.column_names
        assert_same_rows(
            merged_df, [row for rows in staged_by_key.values() for row in rows]
        )
    assert_same_rows(result, expected_changes)


def test_streaming_ingest_aggregates_by_table_and_status(spark, folder):
    groups = defaultdict(list)
    for row, status, _, _, records in expected_inspections(folder):
        groups[row["tabela"], status].append(
            (len(records) - 1 if records else 0, row["recebido_em"])
        )
    expected = [
        (
            *key,
            len(files),
            sum(count for count, _ in files),
            max(received_at for _, received_at in files),
        )
        for key, files in groups.items()
    ]
    assert_same_rows(recenso.stream_delivery_ingest(spark, folder), expected)


def test_member_checksum_failure_is_reported_as_bad_archive(spark, tmp_path):
    # Intentionally flip one byte of the compressed data.
    corrupt_zip = bytearray(make_zip({"Extrato.csv": b"cd_setor;v00001\nS1;10\n"}))
    corrupt_zip[45] ^= 0xFF
    folder = write_tables(
        tmp_path, entregas=[make_delivery(1, bytes(corrupt_zip), "csv_zip")]
    )
    assert recenso.delivery_intake(spark, folder).first().status == "bad_archive"


def test_multi_block_files_are_validated_atomically_and_failures_are_isolated(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("recenso.sources.archives.BLOCK_BYTES", 500)
    large_csv = b"\xef\xbb\xbf" + b"\n" * 600 + b"cd_setor,nota\r\n"
    large_csv += b"".join(
        b'S%d,"a;\n""%b"\r\n\nT%d,5" pipe\n' % (n, "ç".encode() * n, n)
        for n in range(400)
    )
    # Intentionally corrupt the stored checksum; the mismatch is only detected after the last block is read.
    corrupt_zip = bytearray(make_zip({"Extrato.csv": large_csv}))
    corrupt_zip[corrupt_zip.rindex(b"PK\x01\x02") + 16] ^= 0xFF
    suffixes = (b"", b"ragged", b'S,"open', b"S,\xe3")
    rows = [
        make_delivery(n, make_zip({"Extrato.csv": large_csv + suffix}), "csv_zip")
        for n, suffix in enumerate(suffixes)
    ]
    folder = write_tables(
        tmp_path,
        entregas=[
            *rows,
            make_delivery(4, large_csv),
            make_delivery(5, b"cd_setor\nU\n"),
        ],
    )
    add_part(folder, "entregas", [make_delivery(6, bytes(corrupt_zip), "csv_zip")])

    intake_df = recenso.delivery_intake(spark, folder, str(tmp_path / "warehouse"))
    expected = [
        ("ok", "Extrato.csv", 800),
        *[("bad_csv", "Extrato.csv", None)] * 3,
        ("ok", None, 800),
        ("ok", None, 1),
    ]
    actual = (
        intake_df.orderBy("id_entrega")
        .select("status", "member", "registros")
        .collect()
    )
    assert actual == [*expected, ("bad_archive", None, None)]
    stored_df = (
        accepted_deliveries_table(spark, str(tmp_path / "warehouse"))
        .read()
        .filter("id_entrega = 0")
        .orderBy("block_no")
    )
    blocks = [row.csv for row in stored_df.collect()]
    assert b"".join(blocks) == large_csv and max(map(len, blocks)) < 2000

    cells = [
        (record_no, n, cell)
        for record_no, record in enumerate(parse_csv(large_csv)[1:], 1)
        for n, cell in enumerate(record, 1)
    ]
    assert_same_rows(
        recenso.zip_csv_scan(spark, folder).select("record_no", "cell_no", "valor"),
        cells,
    )
    assert recenso.delivery_merge(spark, folder).count() == 801
    ingested_df = recenso.stream_delivery_ingest(spark, folder).select(
        "status", "deliveries", "registros"
    )
    assert_same_rows(
        ingested_df, [("ok", 3, 1601), ("bad_csv", 3, 0), ("bad_archive", 1, 0)]
    )


def test_intake_stores_each_accepted_file_once_and_decompressed(spark, tmp_path):
    content = b"cd_setor\nS1\n"
    warehouse = str(tmp_path / "warehouse")
    archive = make_zip({"x/Extrato.csv": content})
    folder = write_tables(
        tmp_path, entregas=[make_delivery(1, archive, "csv_zip"), make_delivery(2, b"")]
    )
    first_run_rows = recenso.delivery_intake(spark, folder, warehouse).collect()
    add_part(folder, "entregas", [make_delivery(3, content)])
    second_run_df = recenso.delivery_intake(spark, folder, warehouse)
    assert_same_rows(
        second_run_df, [*first_run_rows, (3, "stg_domicilio1", "ok", None, None, 1)]
    )
    stored_df = (
        accepted_deliveries_table(spark, warehouse)
        .read()
        .select("id_entrega", "arquivo", "csv")
    )
    assert_same_rows(
        stored_df, [(1, "Extrato.csv", content), (3, "Extrato.csv", content)]
    )


def test_merge_rejects_overwriting_its_input(spark, empty):
    for warehouse in (f"{empty}/", f"file:{empty}", f"{empty}/x/.."):
        with pytest.raises(ValueError, match="can't replace"):
            recenso.delivery_merge(spark, empty, warehouse=warehouse)
