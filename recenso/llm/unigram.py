"""An exact word unigram model with additive smoothing, used as the baseline for other language models.

The vocabulary grows with the corpus, so only the most frequent words are broadcast, up to a byte limit.
This scores most tokens, including all hot keys, without a shuffle. The rest are looked up with a join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenso.llm.batches import (
    lengths_to_offsets,
    iter_text_chunks,
    map_texts,
    merge_partial_counts,
    sanitize_text,
)
from recenso.operators.grouping import aggregate
from recenso.session import materialize

SMOOTHING = 0.1
FREQUENT_BYTES = 24 * 2**20

_SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def _tokenize(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z, split on ASCII whitespace and append an empty string as the end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_rtrim_whitespace(pc.ascii_lower(texts.cast(pa.string()))), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def count_words(train_docs: DataFrame) -> DataFrame:
    """Return (word, occurrences) counts for the `text` column. Every text, even null, adds an empty end-of-text token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            _tokenize(texts).flatten().value_counts()
            for texts in iter_text_chunks(batch[0] for batch in batches)
        )
        return merge_partial_counts(map(pa.Table.from_struct_array, chunk_counts))

    counts = train_docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "values string, counts long"
    )
    return materialize(
        aggregate(counts, ["values"], occurrences="sum(counts)").toDF(
            "word", "occurrences"
        )
    )


def score_unigram(
    docs: DataFrame, counts: DataFrame, max_broadcast_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Score every row of `docs`, replacing `text` with n_tokens, n_known, train_tokens and base_score.

    `base_score` sums log10((c + 0.1) / (N + 0.1 (V + 1))) over the tokens, where c is a token's count
    in `counts`, N the total count and V the vocabulary size. A null or empty text has only the
    end-of-text token. Duplicate rows are preserved, and existing score columns are overwritten.
    """
    counts = counts.withColumn("band", F.floor(F.log2("occurrences")))
    size_aggs = {
        "tokens": "sum(occurrences)",
        "words": "count(*)",
        "bytes": "sum(octet_length(word) + 12)",
    }
    bands = aggregate(counts, ["band"], **size_aggs).collect()
    total_tokens = sum(band.tokens for band in bands)
    vocab_size = sum(band.words for band in bands)
    top_bands = [
        low.band
        for low in bands
        if sum(high.bytes for high in bands if high.band >= low.band)
        <= max_broadcast_bytes
    ]
    frequent_counts = docs.sparkSession.sparkContext.broadcast(
        counts.filter(F.col("band").isin(top_bands)).drop("band").toArrow()
    )

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        text_indices = tokens.value_parent_indices().to_numpy()
        encoded = tokens.flatten().dictionary_encode()
        occurrences = np.zeros(len(encoded.dictionary) + 1)
        word_indices = pc.index_in(
            frequent_counts.value["word"], encoded.dictionary
        ).fill_null(-1)
        occurrences[word_indices.to_numpy()] = frequent_counts.value[
            "occurrences"
        ].to_numpy()
        is_rare = (occurrences == 0)[encoded.indices]
        log_counts = np.where(occurrences > 0, np.log10(occurrences + SMOOTHING), 0)[
            encoded.indices
        ]
        rare_offsets = lengths_to_offsets(
            np.bincount(text_indices[is_rare], minlength=len(texts))
        )
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, encoded.filter(is_rare).dictionary_decode()
        )
        columns = [
            tokens.value_lengths(),
            np.bincount(text_indices, log_counts),
            rare_words,
        ]
        return pa.StructArray.from_arrays(columns, ["tokens", "logs", "rare"])

    passthrough = F.struct(
        *(f"`{name}`" for name in docs.columns if name not in ("text", *_SCORE_COLUMNS))
    ).alias("row")
    partial_scores = map_texts(
        score_frequent_words, "tokens int, logs double, rare array<string>"
    ).alias("settled")
    partial_scores = materialize(
        docs.select(
            passthrough, partial_scores, F.monotonically_increasing_id().alias("place")
        )
    )

    rare_counts = partial_scores.selectExpr(
        "place", "explode(settled.rare) AS word"
    ).join(counts.filter(~F.col("band").isin(top_bands)).hint("merge"), "word")
    rare_scores = aggregate(
        rare_counts,
        ["place"],
        known="count(*)",
        logs=f"sum(log10(occurrences + {SMOOTHING}D))",
    )
    oov_count_expr = "(size(settled.rare) - coalesce(known, 0))"
    log_sum_expr = (
        f"settled.logs + coalesce(logs, 0) + {oov_count_expr} * log10({SMOOTHING}D)"
    )
    return partial_scores.join(rare_scores, "place", "left").selectExpr(
        "row.*",
        "bigint(settled.tokens) AS n_tokens",
        f"settled.tokens - {oov_count_expr} AS n_known",
        f"{total_tokens}L AS train_tokens",
        f"{log_sum_expr} - settled.tokens * ({math.log10(total_tokens + SMOOTHING * (vocab_size + 1))!r}D) AS base_score",
    )
