"""A byte-level language model based on online logistic context mixing.

Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). Each bit of a
text is predicted from hashed counters for the previous zero to five bytes. A mixer computes a weighted
sum of their log odds, with weights gated on the bit position and the confidence of the higher-order
contexts. An adaptive probability map then refines the result.

A byte's score depends only on its n-gram: the byte and the five before it. Spark therefore counts the
n-grams of the whole training set, and the counters and mixer are trained from those counts. Scoring
never updates the model, which prevents held-out data leakage and makes scores independent of partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recenso.llm.batches import (
    to_bytes_list,
    lengths_to_offsets,
    iter_text_chunks,
    map_texts,
    merge_partial_counts,
    sanitize_text,
)
from recenso.operators.grouping import aggregate
from recenso.session import materialize

ORDERS = 6
TABLE_BITS = 21
SHARD_GRAMS = 500_000

_END_MARKER = b"\n"
_PADDING = 7
_WINDOW_BYTES = 3 * 2**20
_CACHE_BITS = 21
_GRAMS_PER_STEP = 1024
_PRIOR_COUNT = 0.3
_CONFIDENCE_THRESHOLDS = (0.5, 4, 48)
_GATED_ORDERS = 3
_GATES = 8 * (len(_CONFIDENCE_THRESHOLDS) + 1) ** _GATED_ORDERS
_MAX_LOGIT = 12
_KNOTS = 2 * _MAX_LOGIT + 2
_LEARNING_RATE = 0.08
# Fixed-point units per bit. Costs are summed as integers so totals don't depend on summation order.
_COST_UNITS = 2**24
# The 64-bit golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _extract_byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 8-byte n-gram ending at each byte, and each text's (start, end) offsets into them.

    Texts are normalized by lowercasing A-Z, joining words with single spaces and appending an end marker.
    Padding between texts prevents one text from leaking into the next one's contexts.
    """
    lines = [
        b" ".join(text.lower().split()) + _END_MARKER for text in to_bytes_list(texts)
    ]
    data = (_END_MARKER * _PADDING).join([b"", *lines])
    offsets = lengths_to_offsets([len(line) + _PADDING for line in lines])
    return np.ndarray(len(data) - _PADDING, "<u8", data, strides=1), np.stack(
        [offsets[:-1], offsets[1:] - _PADDING]
    )


def _iter_gram_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams in windows of bounded size, along with each text's offsets within the window."""
    stream, spans = _extract_byte_grams(texts)
    for window_start in range(0, len(stream), _WINDOW_BYTES):
        starts, ends = np.clip(spans, window_start, window_start + _WINDOW_BYTES)
        grams = np.concatenate([stream[start:end] for start, end in zip(starts, ends)])
        grams >>= np.uint64(64 - 8 * ORDERS)
        yield grams.view(np.int64), lengths_to_offsets(ends - starts)


def _hash(values: np.ndarray, num_bits: int) -> np.ndarray:
    return (
        (values.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(64 - num_bits)
    ).view(np.int64)


def _compute_bit_contexts(
    grams: np.ndarray, table_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bit of each n-gram's last byte, its bit prefix with a leading 1, and its slot per order."""
    context_bits = 8 * (ORDERS - 1)
    marked_bytes = (grams >> context_bits) | 256
    shifts = np.arange(8, 0, -1)[:, None]
    orders = np.arange(ORDERS)[:, None, None]
    contexts = (grams & (2**context_bits - 1)) >> (context_bits - 8 * orders)
    prefixes = marked_bytes >> shifts
    return (
        (marked_bytes >> (shifts - 1)) & 1,
        prefixes,
        (_hash(contexts, table_bits) + (orders << table_bits)) ^ prefixes,
    )


def _compute_mixer_inputs(
    zero_counts: np.ndarray, one_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert bit counts to the log odds of a 1 and a confidence level for gating."""
    confidence = sum(
        (zero_counts + one_counts > threshold).view(np.uint8)
        for threshold in _CONFIDENCE_THRESHOLDS
    )
    return (
        np.log((one_counts + _PRIOR_COUNT) / (zero_counts + _PRIOR_COUNT)),
        confidence,
    )


class Mixer:
    """Gated weights and an adaptive probability map, both trained online with AdaGrad on the coding cost."""

    def __init__(self) -> None:
        self.parameters = np.zeros(ORDERS * _GATES + 256 * _KNOTS, np.float32)
        self.parameters[: ORDERS * _GATES] = 1 / ORDERS
        self._squared_gradients = np.ones(len(self.parameters))

    def _forward(
        self, log_odds: np.ndarray, confidence: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights, corrections = np.split(self.parameters, [ORDERS * _GATES])
        gates = np.arange(8)[:, None]
        for level in confidence[-_GATED_ORDERS:]:
            gates = gates * (len(_CONFIDENCE_THRESHOLDS) + 1) + level
        logits = np.clip(
            (weights.reshape(ORDERS, -1).take(gates, axis=1) * log_odds).sum(axis=0),
            -_MAX_LOGIT,
            _MAX_LOGIT,
        )
        lower = np.floor(logits)
        knots = prefixes * _KNOTS + lower.astype(int) + _MAX_LOGIT
        fraction = logits - lower
        return (
            logits
            + (1 - fraction) * corrections[knots]
            + fraction * corrections[knots + 1],
            gates,
            knots,
            fraction,
        )

    def predict(
        self, log_odds: np.ndarray, confidence: np.ndarray, prefixes: np.ndarray
    ) -> np.ndarray:
        """Return the log odds that each bit is 1."""
        return self._forward(log_odds, confidence, prefixes)[0]

    def learn(
        self,
        log_odds: np.ndarray,
        confidence: np.ndarray,
        prefixes: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Take one AdaGrad step on the observed `bits`, weighted by their occurrence `counts`."""
        logits, gates, knots, fraction = self._forward(log_odds, confidence, prefixes)
        errors = (bits - 1 / (1 + np.exp(-logits))) * counts
        knots = knots + ORDERS * _GATES
        param_indices = np.concatenate(
            [gates + _GATES * np.arange(ORDERS)[:, None, None], [knots, knots + 1]]
        )
        gradient_terms = errors * np.concatenate([log_odds, [1 - fraction, fraction]])
        gradient = np.bincount(
            param_indices.ravel(), gradient_terms.ravel(), len(self.parameters)
        )
        self._squared_gradients += gradient**2
        self.parameters += _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)


class _CompressedHashTable:
    """A broadcast hash table, compressed because many of its slots are empty."""

    def __init__(self, spark: SparkSession, table: np.ndarray) -> None:
        self._packed = spark.sparkContext.broadcast(
            zstandard.compress(table.ravel().data, 1)
        )
        self._type, self._shape = table.dtype, table.shape

    @cached_property
    def _table(self) -> np.ndarray:
        return np.frombuffer(
            zstandard.decompress(self._packed.value), self._type
        ).reshape(self._shape)

    def take(self, slots: np.ndarray) -> np.ndarray:
        return self._table.take(slots, axis=0)


@dataclass(frozen=True)
class ContextMixingModel:
    table_bits: int
    odds: _CompressedHashTable
    trust: _CompressedHashTable
    mixer: Mixer

    def _costs(self, grams: np.ndarray) -> np.ndarray:
        bits, prefixes, slots = _compute_bit_contexts(grams, self.table_bits)
        logits = self.mixer.predict(
            self.odds.take(slots), self.trust.take(slots[-_GATED_ORDERS:]), prefixes
        )
        nats = np.log1p(np.exp(np.where(bits, -logits, logits)))
        return np.ceil(nats * (_COST_UNITS / math.log(2))).astype(np.int64).sum(axis=0)

    @cached_property
    def _recent(self) -> np.ndarray:
        """Per-task cache of the most recently computed (n-gram, cost) in each hash slot."""
        return np.full((2**_CACHE_BITS, 2), -1)

    def _remembered_costs(self, grams: np.ndarray) -> np.ndarray:
        cached_grams, costs = self._recent.take(_hash(grams, _CACHE_BITS), axis=0).T
        cache_misses = np.flatnonzero(cached_grams != grams)
        new_grams, inverse_indices = np.unique(grams[cache_misses], return_inverse=True)
        new_costs = np.concatenate(
            list(
                map(
                    self._costs,
                    np.array_split(new_grams, len(new_grams) // _GRAMS_PER_STEP + 1),
                )
            )
        )
        slots, first_indices = np.unique(
            _hash(new_grams, _CACHE_BITS), return_index=True
        )
        self._recent[slots] = np.column_stack([new_grams, new_costs])[first_indices]
        costs[cache_misses] = new_costs[inverse_indices]
        return costs

    def _measure(self, texts: pa.Array) -> pa.Array:
        sizes, costs = np.zeros((2, len(texts)), np.int64)
        for grams, offsets in _iter_gram_windows(texts):
            costs += np.diff(lengths_to_offsets(self._remembered_costs(grams))[offsets])
            sizes += np.diff(offsets)
        bits = costs / _COST_UNITS
        columns = [sizes, bits / sizes, -bits * math.log10(2)]
        return pa.StructArray.from_arrays(
            columns, ["n_bytes", "bits_per_byte", "log10_probability"]
        )

    def score(self, column: str = "text") -> Column:
        """Return (n_bytes, bits_per_byte, log10_probability) per text; null or empty text scores as the end marker."""
        return map_texts(
            self._measure,
            "n_bytes long, bits_per_byte double, log10_probability double",
            column,
        )


def _count_grams(training_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            grams
            for texts in iter_text_chunks(batch[0] for batch in batches)
            for grams, _ in _iter_gram_windows(texts)
        )
        return merge_partial_counts(
            pa.table(list(np.unique_counts(grams)), ["values", "counts"])
            for grams in windows
        )

    counts_df = training_df.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "values long, counts long"
    )
    return materialize(
        aggregate(counts_df, ["values"], times="sum(counts)").toDF("gram", "times")
    )


def train_context_mixing(
    training_df: DataFrame, table_bits: int = TABLE_BITS, shard_grams: int = SHARD_GRAMS
) -> ContextMixingModel:
    """Train on every byte of the `text` column. Duplicate rows each count, and null is treated as empty.

    Each order gets at most 2**`table_bits` counters, which bounds the model size. Mixers are trained in
    parallel on shards of about `shard_grams` n-grams, then averaged. With no rows, every byte costs 8 bits.
    """
    grams_df = _count_grams(training_df)
    num_grams = grams_df.count()
    table_bits = min(table_bits, max(num_grams.bit_length() + 3, 8))
    shards = grams_df.withColumn(
        "shard", F.pmod(F.xxhash64("gram"), F.lit(num_grams // shard_grams + 1))
    ).groupBy("shard")

    def iter_minibatches(
        shard: pa.Table, num_batches: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a shard's bit contexts and counts in up to `num_batches` deterministically shuffled batches."""
        grams = shard["gram"].to_numpy()
        counts = shard["times"].to_numpy()
        for indices in np.array_split(
            _hash(grams, 63).argsort(), min(num_batches, len(shard))
        ):
            yield *_compute_bit_contexts(grams[indices], table_bits), counts[indices]

    def count_bits(shard: pa.Table) -> pa.Table:
        bit_counts = np.zeros(2 * ORDERS << table_bits, np.float32)
        for bits, _, slots, counts in iter_minibatches(shard, 64):
            np.add.at(
                bit_counts,
                (2 * slots + bits).ravel(),
                np.tile(counts.astype(np.float32), 8 * ORDERS),
            )
        nonzero_indices = np.flatnonzero(bit_counts)
        return pa.table(
            {
                "cell": nonzero_indices.astype(np.int32),
                "times": bit_counts[nonzero_indices],
            }
        )

    bit_counts = aggregate(
        shards.applyInArrow(count_bits, "cell int, times float"),
        ["cell"],
        times="float(sum(times))",
    )
    bit_counts, counters = bit_counts.toArrow(), np.zeros(
        (ORDERS << table_bits, 2), np.float32
    )
    counters.flat[bit_counts["cell"].to_numpy()] = bit_counts["times"].to_numpy()
    broadcast_counters = _CompressedHashTable(training_df.sparkSession, counters)

    def train_mixer(shard: pa.Table) -> pa.Table:
        mixer = Mixer()
        for bits, prefixes, slots, counts in iter_minibatches(shard, 400):
            # Leave-one-out: exclude each bit's own occurrence from the counts to simulate unseen text.
            slot_counts = broadcast_counters.take(slots)
            mixer.learn(
                *_compute_mixer_inputs(
                    slot_counts[..., 0] - (bits == 0), slot_counts[..., 1] - (bits == 1)
                ),
                prefixes,
                bits,
                counts,
            )
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    mean_params = aggregate(
        shards.applyInArrow(train_mixer, "place long, value float"),
        ["place"],
        value="avg(value)",
    )
    mean_params = mean_params.toArrow()
    averaged_mixer = Mixer()
    averaged_mixer.parameters[mean_params["place"].to_numpy()] = mean_params[
        "value"
    ].to_numpy()
    log_odds, confidence = (
        _CompressedHashTable(training_df.sparkSession, table)
        for table in _compute_mixer_inputs(*counters.T)
    )
    return ContextMixingModel(table_bits, log_odds, confidence, averaged_mixer)
