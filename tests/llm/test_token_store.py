"""Tests that each frame in the token store round-trips the tokenizer output exactly."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from tokenizers import Tokenizer

from recenso.llm.jobs import STORE_VOCABULARY, token_files
from recenso.llm.seekable import FrameReader, write_frames
from recenso.llm.token_store import read_token_store, write_token_store
from recenso.llm.tokens import resolve_vocabulary_path
from tests.llm.corpora import make_documents_df, edge_case_rows, read_table_rows
from tests.support import assert_same_rows


def expected_documents(rows):
    def sort_key(row):
        text_hash = np.uint64(
            xxhash.xxh64_intdigest((row[1] or "").encode(), 42)
        ).astype(np.int64)
        return row[0] is not None, row[0] or 0, text_hash

    tokenizer, rows = Tokenizer.from_file(
        resolve_vocabulary_path(STORE_VOCABULARY)
    ), sorted(rows, key=sort_key)
    encoded = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for _, text in rows
    ]
    return [
        (row[0], start, ids.tobytes())
        for row, start, ids in zip(
            rows, accumulate(map(len, encoded), initial=0), encoded
        )
    ]


def test_sample_round_trips(spark, sample):
    expected = expected_documents(
        read_table_rows(sample, "documents", "doc_id", "text")
    )
    assert_same_rows(
        token_files(spark, sample),
        [(*row[:2], len(row[2]) // 4, zlib.crc32(row[2])) for row in expected],
    )


@pytest.mark.usefixtures("cluster_plans")
def test_edge_cases_round_trip_across_multiple_standard_zstd_files(spark, tmp_path):
    rows = edge_case_rows() + [(doc_id, f"text {doc_id}") for doc_id in range(100)]
    folder = tmp_path / "a store [100%]"
    expected = expected_documents(rows)
    write_token_store(
        make_documents_df(spark, rows),
        str(folder),
        resolve_vocabulary_path(STORE_VOCABULARY),
        documents_per_file=10,
    )
    files = sorted(folder.glob("*.zst"))
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(map(type(folder).read_bytes, files))
    )
    assert len(files) > 11
    assert np.frombuffer(stream.readall(), "<u2").astype("<u4").tobytes() == b"".join(
        row[2] for row in expected
    )

    # Simulate a partial file left by an executor that was lost mid-write.
    (folder / f"{files[0].stem}0.zst").write_bytes(files[0].read_bytes()[:20])
    assert_same_rows(read_token_store(spark, str(folder)), expected)
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, rows),
            str(folder),
            resolve_vocabulary_path(STORE_VOCABULARY),
        )

    # Intentionally corrupt the first frame of the first file and truncate another file to zero bytes.
    files[0].write_bytes(bytes(12) + files[0].read_bytes()[12:])
    files[4].write_bytes(b"")
    doc_ids = [-7, 905, 12345]
    assert_same_rows(
        read_token_store(spark, str(folder), doc_ids),
        [row for row in expected if row[0] in doc_ids],
    )
    with pytest.raises(Exception, match="token file"):
        read_token_store(spark, str(folder)).collect()


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        write_token_store(
            make_documents_df(spark, []),
            str(tmp_path),
            resolve_vocabulary_path(STORE_VOCABULARY),
        ).collect()
        == []
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_corrupt_or_truncated_file_never_returns_wrong_ids():
    documents = [
        (None, np.array([70_000, 2], "<u4").tobytes()),
        (5, np.arange(40, dtype="<u4").tobytes()),
    ]
    buffer = io.BytesIO()
    write_frames(buffer, documents, id_bytes=4, level=3)
    data = buffer.getvalue()

    def try_read(content):
        try:
            reader = FrameReader(pa.BufferReader(content))
            return [
                (doc_id, reader.ids(i))
                for i, doc_id in enumerate(reader.doc_ids.to_pylist())
            ]
        except ValueError:
            return "refused"

    assert try_read(data) == documents
    for offset in range(len(data)):
        assert try_read(data[:offset]) == "refused"
        assert try_read(
            data[:offset] + bytes([data[offset] ^ 0x10]) + data[offset + 1 :]
        ) in (documents, "refused")
