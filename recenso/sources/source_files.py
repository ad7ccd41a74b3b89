"""Read the national source files (plain or zipped CSV) as strings, detecting the delimiter and columns.

A source is a single file or a folder of parts with the same header. Parsing is strict: a wrong cell
count, an unclosed quote or undecodable text fails the read instead of skipping the row. The same
expressions split records into cells regardless of compression or file size.
"""

import csv
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from recenso.catalog import PLAIN_CSV, ZIPPED_CSV, Source
from recenso.functions.delimited import (
    DELIMITERS,
    UNCLOSED_QUOTE_MESSAGE,
    decode_strictly,
    is_complete_record,
    split_cells,
    split_records,
)
from recenso.functions.text import blank_to_null, quote_identifier, quote_literal
from recenso.operators.grouping import aggregate
from recenso.sources import archives
from recenso.sources.files import escape_glob, glob_paths
from recenso.sources.multiline import STRIP_LINE_END_EXPR, join_lines, read_lines

# Maximum size of an archive member that is decompressed and parsed in the same task.
TASK_FILE_BYTES = 32 * 2**20


def locate_sources(
    spark: SparkSession, source_dir: str, manifest: Sequence[Source]
) -> dict[Source, str]:
    """Resolve the path of every source in the manifest, or raise a single error listing all missing sources.

    A zipped source `x.csv` resolves to an already extracted `x.csv`, then to `x.zip`, then to
    the dated archive `x_*.zip` that sorts last by name.
    """
    supported_kinds = (PLAIN_CSV, ZIPPED_CSV)
    unsupported = [
        f"{source.file_name} ({source.kind})"
        for source in manifest
        if source.kind not in supported_kinds
    ]
    if unsupported:
        raise ValueError(
            f"Sources must be of kind {' or '.join(supported_kinds)}: {', '.join(unsupported)}"
        )
    paths = {source: _locate(spark, source_dir, source) for source in manifest}
    missing = [source.file_name for source, path in paths.items() if path is None]
    if missing:
        raise FileNotFoundError(
            f"Sources missing from {source_dir}: {', '.join(missing)}"
        )
    return paths


def _locate(spark: SparkSession, source_dir: str, source: Source) -> str | None:
    stem = escape_glob(source.file_name.rsplit(".", 1)[0])
    zip_patterns = [f"{stem}.zip", f"{stem}_*.zip"] if source.kind == ZIPPED_CSV else []
    for pattern in (escape_glob(source.file_name), *zip_patterns):
        if matches := glob_paths(spark, source_dir, pattern):
            return matches[-1]
    return None


class SourceFile(NamedTuple):
    """A lazily loaded source. `columns` is its lowercased header; `read` returns all rows with those column names."""

    columns: list[str]
    read: Callable[[], DataFrame]


def open_source_file(
    spark: SparkSession, source: Source, path: str, encoding: str = "UTF-8"
) -> SourceFile:
    if path.endswith(".zip"):
        df = read_zipped_csv(
            spark, escape_glob(path), source.file_name, encoding=encoding
        )
        columns = [column.lower() for column in df.columns]
        return SourceFile(columns, partial(df.toDF, *columns))
    _, names = _parse_header(
        path, _first_record(read_lines(spark, escape_glob(path), encoding)), None
    )
    columns = [name.lower() for name in names]
    return SourceFile(
        columns,
        lambda: read_csv(spark, escape_glob(path), encoding=encoding).toDF(*columns),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    delimiter: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a CSV with a header into string columns. Empty cells, quoted or not, become null.

    A parallel scan validates each part's header and checks whether any line ends inside a quoted
    cell. Multiline records are reassembled only if such a line is found.
    """
    lines = read_lines(spark, path, encoding)
    header = _first_record(lines)
    delimiter, columns = _parse_header(path, header, delimiter)
    is_header = f"record = {quote_literal(header)}"

    split_stats = aggregate(
        _lines_to_records(lines),
        ["file", "split"],
        headed=f"min(line) <=> min(IF({is_header}, line, NULL))",
        like_header=f"count_if({is_header})",
        whole=f"every({is_complete_record('record', quote_literal(delimiter))})",
    ).coalesce(1)
    file_stats = aggregate(
        split_stats,
        ["file"],
        same="min_by(headed, split)",
        echoes="sum(like_header) - 1",
        whole="every(whole)",
    )
    headers_match, header_duplicate_count, all_single_line = file_stats.selectExpr(
        "every(same)", "sum(echoes)", "every(whole)"
    ).first()
    if not headers_match:
        raise ValueError(f"The parts of {path} have different headers")
    records = _lines_to_records(
        lines if all_single_line else join_lines(lines, delimiter)
    )
    if header_duplicate_count and not all_single_line:
        header_duplicate_count = (
            records.where(is_header)
            .selectExpr("count(*) - count(DISTINCT file)")
            .first()[0]
        )
    # A split can't distinguish the header from identical data rows, so drop all matches and restore the data rows.
    restored = spark.range(header_duplicate_count).selectExpr(
        f"{quote_literal(header)} AS record"
    )
    return _parse_records(
        records.where(f"NOT {is_header}").select("record").union(restored),
        path,
        delimiter,
        columns,
    )


def _lines_to_records(lines: DataFrame) -> DataFrame:
    return lines.where(r"value NOT IN ('', '\r')").selectExpr(
        "file", "split", "line", f"{STRIP_LINE_END_EXPR} AS record"
    )


def _first_record(lines: DataFrame) -> str:
    return next((row.record for row in _lines_to_records(lines).take(1)), "")


def read_zipped_csv(
    spark: SparkSession,
    path: str,
    member: str,
    delimiter: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read the CSV named `member`, at any depth in each archive under `path`, into string columns.

    A deflate stream isn't splittable, so a single task decompresses it. Parsing is much slower, so the
    blocks of large members are rebalanced across tasks first. Archives are read directly from storage with
    no size limit, except on file systems that only Spark can access, where `binaryFile` caps them at 2 GiB.
    """
    files = spark.read.format("binaryFile").load(path)
    content_expr = (
        "binary(NULL) AS content"
        if all(map(_opens_in_place, files.inputFiles()[:1]))
        else "content"
    )
    files = files.selectExpr("_metadata.file_path AS path", content_expr)
    read_headers = partial(
        archives.read_header_lines, expected=member, encoding=encoding
    )
    members = files.mapInArrow(read_headers, "header string, size bigint")
    min_header, max_header, max_member_bytes = members.selectExpr(
        "min(header)", "max(header)", "max(size)"
    ).first()
    if min_header != max_header:
        raise ValueError(f"The parts of {path} have different headers")
    delimiter, columns = _parse_header(path, min_header, delimiter)

    read_blocks = partial(
        archives.read_source_blocks, expected=member, delimiter=delimiter
    )
    blocks = files.mapInArrow(
        read_blocks, from_arrow_schema(pa.schema(archives.BLOCK_FIELDS))
    )
    if max_member_bytes > TASK_FILE_BYTES:
        blocks = blocks.hint("rebalance")
    records_expr = split_records(
        decode_strictly("head || csv || X'0A'", encoding), quote_literal(delimiter)
    )
    # Every block starts with the header. A block with no records indicates an unterminated record.
    records = blocks.selectExpr(f"posexplode_outer({records_expr}) AS (place, record)")
    return _parse_records(
        records.where("NOT place <=> 0 OR record = ''"), path, delimiter, columns
    )


def _opens_in_place(uri: str) -> bool:
    try:
        archives.open_file(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _parse_records(
    records: DataFrame, path: str, delimiter: str, columns: Sequence[str]
) -> DataFrame:
    """Parse each `record` into `columns`, validating the cell count. A blank record indicates an unclosed quote."""
    cell_count_message = quote_literal(
        f"{path} has a record that doesn't have {len(columns)} cells: "
    )
    error_expr = f"IF(record <> '', {cell_count_message} || left(record, 200), {quote_literal(f'{path} {UNCLOSED_QUOTE_MESSAGE}')})"
    validated_cells_expr = f"IF(record <> '' AND size(cells) = {len(columns)}, cells, raise_error({error_expr}))"
    return (
        records.selectExpr(
            "record", f"{split_cells('record', quote_literal(delimiter))} AS cells"
        )
        .selectExpr(f"{validated_cells_expr} AS cells")
        .selectExpr(
            *(
                f"{blank_to_null(f'cells[{i}]')} AS {quote_identifier(name)}"
                for i, name in enumerate(columns)
            )
        )
    )


def _parse_header(path: str, line: str, delimiter: str | None) -> tuple[str, list[str]]:
    if not line:
        raise ValueError(f"{path} has no header")
    delimiter = delimiter or max(DELIMITERS, key=line.count)
    if delimiter not in DELIMITERS:
        raise ValueError(f"The delimiter must be one of {DELIMITERS}")
    return delimiter, next(csv.reader([line], delimiter=delimiter))
