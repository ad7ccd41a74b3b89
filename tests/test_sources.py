"""Tests for source file readers, CSV exports and batch-updated tables."""

import csv
import io
import random

import pytest

from recenso.catalog import DEMOGRAPHY, SOURCES, TERRITORY, Source
from recenso.session import summary_frame
from recenso.sources.archives import choose_member, read_csv_blocks
from recenso.sources.batches import TOMBSTONE_COLUMN, AppendTable, KeyedTable
from recenso.sources.exports import Export
from recenso.sources.source_files import locate_sources, read_csv, read_zipped_csv
from tests.inputs import make_zip
from tests.support import assert_same_rows, read_export, collect_rows


def generate_csv_edge_case_text(rng):
    """Return a short random string of characters that exercise CSV parsing edge cases."""
    return "".join(rng.choices(' "\\;,\t\r\n#0aç\U0001f3d8', k=rng.randrange(6)))


def read_plain_or_zipped(spark, folder, kind, content, **options):
    if kind == "plain":
        (folder / "Dados.csv").write_bytes(content)
        return read_csv(spark, str(folder / "Dados.csv"), **options)
    (folder / "Dados.zip").write_bytes(
        make_zip({"leiame.txt": b"", "a/b/DADOS.CSV": content, "outro.csv": b"x\n1"})
    )
    return read_zipped_csv(spark, str(folder / "Dados.zip"), "Dados.csv", **options)


@pytest.mark.parametrize("kind", ["plain", "zipped"])
class TestSourceFiles:
    @pytest.mark.parametrize(
        ("delimiter", "ending", "encoding"),
        [(";", "\n", "utf-8"), (",", "\r\n", "utf-8-sig"), ("\t", "\r\n", "utf-8")],
    )
    def test_preserves_text_verbatim(
        self, spark, tmp_path, kind, delimiter, ending, encoding
    ):
        rng = random.Random(7)
        rows = [
            [generate_csv_edge_case_text(rng) for _ in range(3)] for _ in range(400)
        ]
        rows += [["", "", ""], ["007", "NULL", "NaN"]] * 2
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, delimiter=delimiter, lineterminator=ending, quoting=csv.QUOTE_ALL
        )
        writer.writerows([["CD_setor", "a.b `c`", "V1"], *rows])
        result = read_plain_or_zipped(
            spark, tmp_path, kind, buffer.getvalue().encode(encoding)
        )
        assert result.dtypes == [
            ("CD_setor", "string"),
            ("a.b `c`", "string"),
            ("V1", "string"),
        ]
        assert collect_rows(result) == [
            tuple(cell or None for cell in row) for row in rows
        ]

    def test_keeps_all_null_records_and_skips_empty_lines(self, spark, tmp_path, kind):
        assert collect_rows(
            read_plain_or_zipped(spark, tmp_path, kind, b"a\tb\n\t\n\n 1\t2 \n")
        ) == [(None, None), (" 1", "2 ")]

    def test_header_only_file_returns_empty_dataframe(self, spark, tmp_path, kind):
        for content in (b"a;b\n", b"a;b"):
            result = read_plain_or_zipped(spark, tmp_path, kind, content)
            assert (result.columns, result.collect()) == (["a", "b"], [])

    def test_non_utf8_file_requires_explicit_encoding(self, spark, tmp_path, kind):
        content = "a;b\nSão;1\n".encode("latin-1")
        assert collect_rows(
            read_plain_or_zipped(spark, tmp_path, kind, content, encoding="ISO-8859-1")
        ) == [("São", "1")]
        with pytest.raises(Exception, match="(?i)utf-?8"):
            read_plain_or_zipped(spark, tmp_path, kind, content).collect()

    def test_raises_on_record_with_extra_fields(self, spark, tmp_path, kind):
        with pytest.raises(Exception, match="1;2;3"):
            read_plain_or_zipped(spark, tmp_path, kind, b"a;b\n1;2;3\n").collect()


def test_large_plain_csv_is_split_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    rows = [(f"{i:05d}", 'say "x;y"') for i in range(2000)]
    content = "\N{BYTE ORDER MARK}a;b\r\n" + "".join(
        f'{code};"say ""x;y"""\r\n' for code, _ in rows
    )
    result = read_plain_or_zipped(spark, tmp_path, "plain", content.encode())
    assert result.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(result, rows)


@pytest.fixture
def small_splits(configure, monkeypatch):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    monkeypatch.setattr("recenso.sources.source_files.TASK_FILE_BYTES", 0)
    monkeypatch.setattr("recenso.sources.archives.BLOCK_BYTES", 700)


@pytest.mark.usefixtures("small_splits", "cluster_plans")
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_multiline_csv_files_are_split_across_partitions(spark, tmp_path, ending):
    rng = random.Random(11)
    rows = [
        [generate_csv_edge_case_text(rng) for _ in range(5)] for _ in range(400)
    ] + [list("abcde"), ["\n" * 900, *"bcde"]]
    for name in ("1.csv", "2.csv"):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", lineterminator=ending).writerows(
            [list("abcde"), [], *rows]
        )
        (tmp_path / name).write_bytes(buffer.getvalue().encode("utf-8-sig"))
    result = read_csv(spark, str(tmp_path))
    assert result.selectExpr("spark_partition_id()").distinct().count() > 20
    assert_same_rows(result, [tuple(cell or None for cell in row) for row in rows * 2])

    (tmp_path / "3.csv").write_bytes(f"e;d;c;b;a{ending}".encode())
    with pytest.raises(Exception, match="different headers"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("kind", ["plain", "zipped"])
@pytest.mark.parametrize("padding", [0, 300], ids=["one split", "many splits"])
class TestOneOutcomeAtEverySize:
    @pytest.fixture
    def read(self, request, spark, tmp_path, kind, padding):
        """Return a function that parses the given records between padding rows, then filters out the padding."""
        if padding:
            request.getfixturevalue("small_splits")

        def read(header, records):
            padding_rows = b"p;q\n" * padding
            rows = collect_rows(
                read_plain_or_zipped(
                    spark,
                    tmp_path,
                    kind,
                    header + padding_rows + records + padding_rows,
                )
            )
            assert rows.count(("p", "q")) == 2 * padding
            return [row for row in rows if row != ("p", "q")]

        return read

    @pytest.mark.parametrize("header", [b"a;b\n", b"a;b\r\n"])
    def test_parses_mixed_line_endings_unescaped_quotes_and_multiline_fields(
        self, read, header
    ):
        records = {
            b"K;v\r\n": ("K", "v"),
            b"L;v\rw\n": ("L", "v\rw"),
            b'1;5" pipe\n': ("1", '5" pipe'),
            b'2;"x\r\na;b\n'
            + b"3;y\n" * 500
            + b'z"\r\n': ("2", "x\r\na;b\n" + "3;y\n" * 500 + "z"),
            b"a;b\n": ("a", "b"),
            b'"\n";"\n""\n" tail"\n': ("\n", '\n"\n tail"'),
        }
        assert_same_rows(read(header, b"".join(records)), list(records.values()))

    def test_raises_on_unclosed_quote(self, read):
        with pytest.raises(Exception, match="never closed"):
            read(b"a;b\n", b'1;x\n2;"open\n3;y\n')

    def test_raises_on_record_with_missing_fields(self, read):
        with pytest.raises(Exception, match="have 2 cells: alone"):
            read(b"a;b\n", b'1;"x\ny"\nalone\n')


def test_unclosed_quote_fails_before_buffering_entire_zip_member(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("recenso.sources.archives.BLOCK_BYTES", 100)
    monkeypatch.setattr("recenso.sources.archives.LONGEST_RECORD_BYTES", 1000)
    content = b'a;b\n1;"open\n' + b"2;x\n" * 10_000
    file = io.BytesIO(content)
    assert list(read_csv_blocks(file))[-1]["csv"] is None and file.tell() < 1500
    with pytest.raises(Exception, match="never closed"):
        read_plain_or_zipped(spark, tmp_path, "zipped", content).collect()


@pytest.mark.parametrize("in_place", [True, False])
def test_archive_is_read_in_place_or_falls_back_to_spark(
    spark, configure, monkeypatch, tmp_path, in_place
):
    if in_place:
        configure({"spark.sql.sources.binaryFile.maxLength": "10"})
    else:
        monkeypatch.setattr(
            "recenso.sources.source_files._opens_in_place", lambda uri: False
        )
    folder = tmp_path / "100% of the files"
    folder.mkdir()
    assert collect_rows(read_plain_or_zipped(spark, folder, "zipped", b"a;b\n1;2")) == [
        ("1", "2")
    ]


@pytest.mark.usefixtures("cluster_plans")
def test_large_zip_member_is_split_across_partitions(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("recenso.sources.source_files.TASK_FILE_BYTES", 4096)
    monkeypatch.setattr("recenso.sources.archives.BLOCK_BYTES", 4096)
    rows = [(f"{i:05d}", "two\nlines", None) for i in range(2000)]
    content = "a;b;c\n" + "".join(f'{code};"{text}";\n' for code, text, _ in rows)
    result = read_plain_or_zipped(spark, tmp_path, "zipped", content.encode())
    assert result.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(result, rows)


def test_multipart_source_is_read_only_when_headers_match(spark, tmp_path):
    (tmp_path / "1.zip").write_bytes(make_zip({"d.csv": b"a;b\n1;2\n"}))
    (tmp_path / "2.zip").write_bytes(make_zip({"x/d.csv": b"a;b\n3;4\n"}))
    assert_same_rows(
        read_zipped_csv(spark, str(tmp_path), "d.csv"), [("1", "2"), ("3", "4")]
    )
    (tmp_path / "3.zip").write_bytes(make_zip({"d.csv": b"b;a\n6;5\n"}))
    with pytest.raises(Exception, match="different headers"):
        read_zipped_csv(spark, str(tmp_path), "d.csv").collect()


def test_missing_zip_member_error_lists_available_csv_files(spark, tmp_path):
    (tmp_path / "d.zip").write_bytes(make_zip({"z.csv": b"", "doc/d_2025.csv": b""}))
    with pytest.raises(
        Exception, match="holds no d.csv. Its CSV files: doc/d_2025.csv, z.csv"
    ):
        read_zipped_csv(spark, str(tmp_path), "d.csv")


@pytest.mark.parametrize(
    ("candidates", "expected", "chosen"),
    [
        (["A.CSV", "z/a.csv"], "a.csv", "z/a.csv"),
        (["y/A.csv", "x/a.CSV"], "a.csv", "x/a.CSV"),
        (["a.b.csv", "A.csv"], "a.txt", "A.csv"),
        (["a_20250301.csv", "a.csv/b.csv", "a.csv.csv"], "a.csv", None),
    ],
)
def test_choose_member_returns_best_name_match(candidates, expected, chosen):
    assert choose_member(candidates, expected) == chosen


def test_locate_sources_finds_plain_zipped_and_date_suffixed_files(spark, tmp_path):
    folder = tmp_path / "raw [2022]"
    folder.mkdir()
    stem = DEMOGRAPHY.file_name.removesuffix(".csv")
    for name in (
        f"{stem}_20240101.zip",
        f"{stem}_20250417.zip",
        f"{stem}.zip",
        f"{stem}.csv",
    ):
        (folder / name).touch()
        assert locate_sources(spark, str(folder), [DEMOGRAPHY])[DEMOGRAPHY].endswith(
            f"/{name}"
        )


def test_locate_sources_reports_all_missing_sources(spark, tmp_path):
    (tmp_path / TERRITORY.file_name).touch()
    with pytest.raises(FileNotFoundError) as exc_info:
        locate_sources(spark, str(tmp_path), SOURCES)
    assert [source.file_name in str(exc_info.value) for source in SOURCES] == [
        False
    ] + [True] * 6


def test_locate_sources_rejects_unknown_source_kind(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        locate_sources(spark, str(tmp_path), [Source("stg_outro", "outro.csv", "xlsx")])


@pytest.mark.usefixtures("cluster_plans")
def test_export_preserves_order_and_values_across_part_files(spark, tmp_path):
    rng = random.Random(8)
    sizes = sorted(
        (rng.random() * 10.0 ** rng.randrange(-9, 12) for _ in range(500)), reverse=True
    ) + [None]
    rows = [
        (generate_csv_edge_case_text(rng), size, generate_csv_edge_case_text(rng))
        for size in sizes
    ]
    schema = "first string, size double, last string"
    export = Export("report", ("size DESC",))
    export.write(
        summary_frame(spark, [("stale", 1e20, "")] * 5000, schema), str(tmp_path)
    )
    export.write(
        summary_frame(spark, rng.sample(rows, len(rows)), schema), str(tmp_path)
    )

    header, *records = read_export(tmp_path, "report")
    assert len(list(tmp_path.glob("report.csv/part-*"))) > 1
    assert header == ["first", "size", "last"]
    assert [
        (first, float(size) if size else None, last) for first, size, last in records
    ] == rows
    numbered_rows = [
        (line_no, first or None, size, last or None)
        for line_no, (first, size, last) in enumerate(rows, 1)
    ]
    assert (
        sorted(collect_rows(export.read_numbered(spark, str(tmp_path), schema)))
        == numbered_rows
    )


def test_empty_export_includes_header(spark, tmp_path):
    Export("report", ("id",)).write(spark.range(5).filter("id < 0"), str(tmp_path))
    assert read_export(tmp_path, "report") == [["id"]]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "log", "id bigint")
    assert table.read().collect() == []
    table.append(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(10, 20).selectExpr(
                "IF(id = 19, raise_error('stopped'), id) AS id"
            )
        )
    assert_same_rows(table.read(), [(0,)])
    table.append(spark.range(1, 2))
    assert_same_rows(table.append(spark.range(7, 9), number=1), [(1,)])
    assert_same_rows(table.read(), [(0,), (1,)])


def test_merge_matches_reference_dict_across_snapshots(spark, tmp_path):
    rng = random.Random(9)
    table = KeyedTable(
        spark, str(tmp_path), "table", "key int, value int", ["key"], snapshot_every=3
    )
    expected_states = [{}]
    for batch_number in range(8):
        changes = [
            (key, batch_number, rng.random() < 0.3)
            for key in rng.sample([None, *range(9)], 4)
        ]
        stored_df = table.merge(
            summary_frame(
                spark, changes, f"key int, value int, {TOMBSTONE_COLUMN} boolean"
            )
        )
        upserts = {key: value for key, value, is_deleted in changes if not is_deleted}
        changed_keys = [key for key, _, _ in changes]
        expected_states.append(
            {
                key: value
                for key, value in expected_states[-1].items()
                if key not in changed_keys
            }
            | upserts
        )
        assert dict(stored_df.collect()) == upserts
        assert_same_rows(table.read(), list(expected_states[-1].items()))
    assert dict(table.read(as_of=1).collect()) == expected_states[2]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot-00000006",
        "batch-00000007",
    }


def test_replace_groups_deletes_stale_rows_in_replaced_groups(spark, tmp_path):
    schema = "town string, place int, value int"
    table = KeyedTable(spark, str(tmp_path), "table", schema, ["town", "place"])
    table.merge(
        summary_frame(
            spark, [("a", 1, 0), ("a", 2, 0), ("b", 1, 0), ("c", 1, 0)], schema
        )
    )
    towns_df = summary_frame(spark, [("a",), ("b",)], "town string")
    table.replace_groups(
        towns_df, summary_frame(spark, [("a", 2, None), ("a", 3, 1)], schema)
    )
    assert_same_rows(table.read(), [("a", 2, None), ("a", 3, 1), ("c", 1, 0)])


@pytest.mark.parametrize("broadcast_limit", [2**25, 0])
def test_multiline_records_in_single_split_are_reassembled_in_chunks(
    spark, monkeypatch, tmp_path, broadcast_limit
):
    for module in ("sources.multiline", "operators.joins"):
        monkeypatch.setattr(f"recenso.{module}.BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr("recenso.sources.multiline.PIECE_LINES", 25)
    monkeypatch.setattr("recenso.sources.multiline.TASK_BYTES", 50_000)
    rows = [(str(i), "x\n" * (i % 3 if i % 500 else 90) + "y") for i in range(3000)]
    content = "a;b\n" + "".join(f'{code};"{text}"\n' for code, text in rows)
    result = read_plain_or_zipped(spark, tmp_path, "plain", content.encode())
    assert_same_rows(result, rows)
    partition_counts_df = (
        result.filter("b = 'y'")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 250
