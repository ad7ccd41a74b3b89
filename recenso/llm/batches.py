"""Helpers for passing text to Python workers in size-bounded Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2**21
TALLY_ROWS = 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for Python workers: null becomes '', and invalid UTF-8 becomes replacement characters.

    Also sets the session's Arrow batch size to `CHUNK_BYTES` unless it is already configured, because
    Spark buffers each batch several times off-heap.
    """
    conf = SparkSession.active().conf
    conf.set(
        _ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES))
    )
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield texts in chunks of about `CHUNK_BYTES`, without splitting any individual text."""
    for texts in batches:
        starts = np.unique(
            flatten_text_bytes(texts)[1][:-1] // CHUNK_BYTES, return_index=True
        )[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield texts[start:end]
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain everything it allocated.
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply `func` to chunks of whole texts in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(return_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(func, iter_text_chunks([texts]))))

    return map_chunks(sanitize_text(column))


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_key_aligned_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (batch, offsets) pairs, where the offsets delimit the complete key groups in the batch.

    The input must be sorted by `keys`, which must be non-null. This avoids the per-group overhead
    of a grouped map when there are many small groups.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        key_changed = np.any(
            [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys], axis=0
        )
        offsets = np.append(0, np.flatnonzero(key_changed) + 1)
        pending = [batch[offsets[-1] :]]
        if len(offsets) > 1:
            yield batch, offsets
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def merge_partial_counts(
    partial_counts: Iterable[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (values, counts) tables in a buffer sized by `TALLY_ROWS`. Spark does the final aggregation."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return sums.rename_columns({"counts_sum": "counts"})

    buffer = []
    for table in partial_counts:
        buffer.append(table)
        if sum(map(len, buffer)) > 2 * TALLY_ROWS:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) > TALLY_ROWS:
                yield from buffer.pop().to_batches(2**16)
    if buffer:
        yield from sum_counts(buffer).to_batches(2**16)
