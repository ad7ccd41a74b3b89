"""Helpers for keying, sampling, joining and filtering documents.

A document is keyed by its id and a hash of its text. A row with a null id, or one that shares its id
with a different text, is therefore evaluated separately, while duplicate rows share one result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenso.operators.joins import BROADCAST_LIMIT_BYTES
from recenso.session import materialize


def document_key() -> Column:
    """Return `document`, the struct of doc_id and text hash used as the join key for operator results."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def held_out(num_folds: int) -> Column:
    """Flag holdout rows: the id is null, or the CRC-32 of its string form is a multiple of `num_folds`."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def hash_sample(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Return up to `sample_size` rows with the smallest 64-bit hashes, filtering out most others before the sort."""
    row_count = max(df.count(), 1)
    threshold = (2**64 - 1) * min(2 * sample_size + 100, row_count) // row_count - 2**63
    return df.filter(hash_col <= threshold).orderBy(hash_col).limit(sample_size)


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize `df` and hint a broadcast join if its estimated size is small, otherwise a sort-merge join."""
    df = materialize(df)
    size_bytes = df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + 16 * len(df.columns))
    ).first()[0]
    return df.hint(
        "broadcast" if (size_bytes or 0) <= BROADCAST_LIMIT_BYTES else "merge"
    )


def join_documents(docs_df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join `results_df` on `document`, nesting the columns of `docs_df` in a `row` struct to avoid name collisions.

    Texts are only shuffled if the results are too large to broadcast.
    """
    return docs_df.select(F.struct("*").alias("row"), document_key()).join(
        materialize_with_join_hint(results_df), "document", how
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs_df` against `excluded_df` on `document`, preserving all input columns."""
    return join_documents(docs_df, excluded_df.select("document"), "left_anti").select(
        "row.*"
    )
