"""Store a tokenized corpus in seekable Zstandard files, sorted by ascending doc_id.

Each task attempt writes to unique file names, and Spark commits a manifest of the completed files.
Readers only open files listed in the manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections import deque
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from recenso.llm.batches import CHUNK_BYTES, sanitize_text
from recenso.llm.seekable import FrameReader, write_frames
from recenso.llm.tokens import END_ID, ID_BYTES, make_token_encoder
from recenso.operators.ordered import running_sums
from recenso.session import materialize
from recenso.sources.files import glob_paths, qualify_path
from recenso.sources.tables import read_table, table_path

MANIFEST = "manifest"
DOCUMENTS_PER_FILE = 250_000

_FILE_STATS_COLUMNS = ("first_doc_id", "last_doc_id", "documents", "tokens")
_FILES_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_FILE_STATS_COLUMNS, pa.int64())
)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-qualified folder to a file system and path. Spark doesn't URI-escape local paths."""
    return FileSystem.from_uri(folder.removeprefix("file:"))


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int = END_ID,
    level: int = 3,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> DataFrame:
    """Write each row's token ids, followed by `end_id`, to `folder`, which must not already contain a store.

    Returns the manifest: (file, first_doc_id, last_doc_id, documents, tokens, tokens_before). Null
    or empty text is stored as just `end_id`. Rows with duplicate ids are all stored, ordered by text
    hash, and null ids sort first. Empty input yields an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if glob_paths(spark, folder, f"{MANIFEST}.parquet"):
        raise FileExistsError(f"{folder} already holds a token store.")
    max_token_id = max(end_id, *Tokenizer.from_file(vocabulary).get_vocab().values())
    id_bytes = 2 if max_token_id < 2**16 else ID_BYTES
    encode = make_token_encoder(spark, vocabulary, end_id)

    def encode_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        doc_ids = deque()

        def extract_texts(batch: pa.RecordBatch) -> pa.Array:
            doc_ids.extend(batch["doc_id"].to_pylist())
            return batch["text"]

        return (
            (doc_ids.popleft(), ids.as_py())
            for chunk in encode(map(extract_texts, batches))
            for ids in chunk
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        rows = encode_rows(batches)
        for file_index, first_row in enumerate(rows):
            file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid.uuid4().hex}.zst"
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=CHUNK_BYTES
            ) as file:
                write_frames(
                    file,
                    chain([first_row], islice(rows, documents_per_file - 1)),
                    id_bytes,
                    level,
                )
            with file_system.open_input_file(f"{path}/{file_name}") as file:
                reader = FrameReader(file)
            doc_id_range = pc.min_max(reader.doc_ids).as_py()
            file_stats = (
                doc_id_range["min"],
                doc_id_range["max"],
                len(reader.doc_ids),
                reader.token_bounds[-1],
            )
            yield pa.record_batch(
                [[value] for value in (file_name, *file_stats)], schema=_FILES_SCHEMA
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    texts = sorted_docs.select("doc_id", sanitize_text().alias("text"))
    files = materialize(texts.mapInArrow(write_files, from_arrow_schema(_FILES_SCHEMA)))
    manifest = running_sums(files, [], ["file"], ["tokens"]).drop("tokens_total")
    manifest.write.parquet(table_path(folder, MANIFEST))
    return read_table(spark, folder, MANIFEST)


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """Read (doc_id, start, ids) rows from a token store, optionally filtered to `doc_ids`.

    `start` is the document's global token offset, and `ids` are little-endian unsigned 32-bit
    integers. Files are pruned by their doc_id range, and only the requested frames are
    decompressed. Unknown ids are ignored. A frame checksum mismatch fails the read.
    """
    folder = qualify_path(spark, folder)
    requested_ids = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read_file(entry: dict) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            reader = FrameReader(file)
            indices = np.arange(len(reader.doc_ids))
            if requested_ids is not None:
                indices = np.flatnonzero(
                    pc.is_in(reader.doc_ids, pa.array(requested_ids))
                )
            chunk_ids = (
                np.cumsum(np.diff(reader.token_bounds)[indices])
                * ID_BYTES
                // CHUNK_BYTES
            )
            for chunk in np.split(indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
                starts = entry["tokens_before"] + reader.token_bounds[chunk]
                yield pa.record_batch(
                    [reader.doc_ids.take(chunk), starts, list(map(reader.ids, chunk))],
                    schema=_DOCUMENTS_SCHEMA,
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            min_id = entry["first_doc_id"]
            max_id = entry["last_doc_id"]
            if requested_ids is None or (
                min_id is not None
                and np.any((min_id <= requested_ids) & (requested_ids <= max_id))
            ):
                yield from read_file(entry)

    manifest = read_table(spark, folder, MANIFEST)
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_files, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )
