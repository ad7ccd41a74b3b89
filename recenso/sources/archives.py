"""Extract ZIP archives on executors, since Spark has no built-in ZIP reader.

Members are decompressed one block at a time, so they can be of any size. Blocks end on record
boundaries and carry the header, so Spark can parse each block independently.
"""

import codecs
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

from recenso.catalog import PLAIN_CSV
from recenso.functions.delimited import DELIMITERS, LONGEST_RECORD_BYTES, RECORD_PATTERN

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 4 * 2**20
# `head` is the header line to prepend to every block after the first; `is_whole` marks a single-block file.
BLOCK_FIELDS = {
    "block_no": pa.int32(),
    "is_whole": pa.bool_(),
    "head": pa.binary(),
    "csv": pa.binary(),
}
OUTCOME_FIELDS = {
    "failure": pa.string(),
    "member": pa.string(),
    "candidates": pa.list_(pa.string()),
}
# Raised by zipfile and its decompressors for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)


def list_csv_members(archive: zipfile.ZipFile) -> list[str]:
    """Return the full paths of the archive's CSV files, at any depth, sorted by code point."""
    return sorted(path for path in archive.namelist() if path.lower().endswith(".csv"))


def choose_member(candidates: Sequence[str], expected: str) -> str | None:
    """Return the candidate whose file name best matches `expected`, or None if there is no match.

    Prefers an exact match, then a case-insensitive match, then a match with a different extension.
    Ties are broken by the lexicographically smallest path.
    """

    def get_mismatch_flags(path: str) -> tuple[bool, bool, bool]:
        name = path.rpartition("/")[2]
        stems = {file_name.lower().rsplit(".", 1)[0] for file_name in (name, expected)}
        return len(stems) > 1, name.lower() != expected.lower(), name != expected

    matches = [path for path in candidates if not all(get_mismatch_flags(path))]
    return min(matches, key=lambda path: (get_mismatch_flags(path), path), default=None)


def read_csv_blocks(file: BinaryIO, delimiter: str | None = None) -> Iterator[dict]:
    """Yield a CSV file as `BLOCK_FIELDS` rows. If a record is too long to buffer, the last row has a null `csv`."""
    header, buffer = b"", file.read(BLOCK_BYTES)
    for block_no in count():
        end = 0
        while (
            not end
            and len(buffer) <= LONGEST_RECORD_BYTES
            and (chunk := file.read(BLOCK_BYTES))
        ):
            next_header, end = _find_record_boundary(header, buffer, delimiter)
            buffer += chunk
        if not end:
            remainder = None if file.read(1) else buffer
            yield {
                "block_no": block_no,
                "is_whole": block_no == 0,
                "head": header,
                "csv": remainder,
            }
            return
        yield {
            "block_no": block_no,
            "is_whole": False,
            "head": header,
            "csv": buffer[:end],
        }
        header, buffer = next_header, buffer[end:]


def _find_record_boundary(
    header: bytes, block: bytes, delimiter: str | None
) -> tuple[bytes, int]:
    """Return the header line and the end offset of the block's last complete record (0 if there is none)."""
    text = re.sub(
        rb"\A(?:\r?\n)*+", b"", (header + block).removeprefix(codecs.BOM_UTF8), count=1
    )
    delimiter = delimiter or max(
        DELIMITERS, key=text.partition(b"\n")[0].decode("latin-1").count
    )
    pattern = rf"{RECORD_PATTERN}\r?\n".replace("D", delimiter).encode()
    match = re.match(
        (
            b"(%b)(?:%b)*+" % (pattern, pattern)
            if b'"' in text
            else rb"([^\n]*+\n)(?s:.*\n)?"
        ),
        text,
    )
    return (match[1], match.end() - len(text) + len(block)) if match else (header, 0)


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("csv") or b"") + 256
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def unpack_deliveries(deliveries: Batches, schema: pa.Schema) -> Batches:
    """Emit one row per CSV block. A failed delivery ends with a `failure` row and doesn't affect the others."""
    rows = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in deliveries
        for index in range(len(batch))
    )
    return _to_record_batches(
        (row | block for row in rows for block in _unpack_delivery(row)), schema
    )


def _unpack_delivery(delivery: dict) -> Iterator[dict]:
    failure_row = {"block_no": 0, "is_whole": True}
    if delivery["failure"]:
        yield failure_row
    elif delivery["tipo"] == PLAIN_CSV:
        yield from read_csv_blocks(io.BytesIO(delivery["conteudo"]))
    else:
        try:
            archive = zipfile.ZipFile(io.BytesIO(delivery["conteudo"]))
            candidates = list_csv_members(archive)
            if member := choose_member(candidates, delivery["arquivo"]):
                for block in read_csv_blocks(archive.open(member)):
                    yield block | {"member": member}
                    failure_row = {"block_no": block["block_no"] + 1, "is_whole": False}
            else:
                yield failure_row | {
                    "failure": "no_match" if candidates else "no_csv",
                    "candidates": candidates or None,
                }
        except _CORRUPT_ARCHIVE_ERRORS:
            yield failure_row | {"failure": "bad_archive"}


def read_header_lines(files: Batches, expected: str, encoding: str) -> Batches:
    """Yield the expected member's first non-empty line and uncompressed size for each (path, content) archive."""
    for member, size in _open_members(files, expected):
        lines = (
            line.removeprefix(codecs.BOM_UTF8).removesuffix(b"\n").removesuffix(b"\r")
            for line in member
        )
        yield pa.record_batch(
            {
                "header": [next(filter(None, lines), b"").decode(encoding)],
                "size": [size],
            }
        )


def read_source_blocks(files: Batches, expected: str, delimiter: str) -> Batches:
    """Read the expected member of each (path, content) archive as CSV blocks."""
    blocks = (
        block
        for member, _ in _open_members(files, expected)
        for block in read_csv_blocks(member, delimiter)
    )
    return _to_record_batches(blocks, pa.schema(BLOCK_FIELDS))


def open_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _open_members(
    files: Batches, expected: str
) -> Iterator[tuple[zipfile.ZipExtFile, int]]:
    """Yield each archive's expected member and its size, reading from `path` when `content` is null."""
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else open_file(path)
            ) as file:
                archive = zipfile.ZipFile(file)
                candidates = list_csv_members(archive)
                member = choose_member(candidates, expected)
                if member is None:
                    available = ", ".join(candidates) or "none"
                    raise FileNotFoundError(
                        f"{path} holds no {expected}. Its CSV files: {available}"
                    )
                yield archive.open(member), archive.getinfo(member).file_size
