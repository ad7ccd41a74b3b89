"""Detect benchmark passages in training documents by winnowing, using only DataFrame functions.

Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
In every window of words, the k-gram with the smallest hash is selected as a fingerprint. Identical
windows select the same k-gram, so joining on fingerprints finds every shared window. Each hit is
then extended in both directions to the passages that contain it. These are compared word for word,
so a hash collision cannot cause a false positive.

Hits are joined only to distinct fingerprints and passages. A phrase shared by thousands of items is
therefore extended once per occurrence, and mapped back to those items once per document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenso.llm.corpus import (
    document_key,
    materialize_with_join_hint,
    exclude_documents,
)
from recenso.operators.grouping import aggregate, union_all
from recenso.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Items shorter than a full window fall back to the largest of these window sizes that fits.
SHORT_WINDOWS = (1, 2, 4)

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z. Null yields no words."""
    text = F.coalesce(text, F.lit(""))
    # `lower` would also change non-ASCII letters, and `translate` is several times slower than these scans.
    for letter in map(chr, range(ord("A"), ord("Z") + 1)):
        text = F.replace(text, F.lit(letter), F.lit(letter.lower()))
    return F.array_remove(F.split(text, _SEPARATORS), "")


@dataclass(frozen=True)
class _Winnowing:
    """A fingerprinting scheme in which texts sharing `window` consecutive words always share a fingerprint."""

    window: int

    @property
    def gram(self) -> int:
        return min(GRAM_WORDS, self.window)

    def fingerprints(self, texts_df: DataFrame, max_length: int) -> DataFrame:
        """Return one row per selected k-gram of `words`, indexed by `ordinal`, or a null-filled row if a text has none.

        `place` is the k-gram's word offset. `context` covers every passage of up to `max_length` words
        that contains the k-gram, and `before` is the number of context words preceding it.
        """

        def map_sliding_windows(length: int, value_sql: str) -> str:
            starts_sql = f"sequence(0, size(words) - {length})"
            return f"IF(size(words) < {length}, array(), transform({starts_sql}, i -> {value_sql}))"

        # Pack the position into the low 32 bits so the minimum also gives its offset; ties go to the leftmost.
        packed_hash_sql = f"shiftleft(xxhash64({', '.join(f'words[i + {n}]' for n in range(self.gram))}), 32) | i"
        window_hashes = [f"ranked[i + {n}]" for n in range(self.window - self.gram + 1)]
        min_hashes_sql = (
            map_sliding_windows(self.window, f"least({', '.join(window_hashes)})")
            if window_hashes[1:]
            else "ranked"
        )
        margin = max_length - self.gram
        return (
            texts_df.selectExpr(
                "*", f"{map_sliding_windows(self.gram, packed_hash_sql)} AS ranked"
            )
            .selectExpr(*texts_df.columns, f"array_distinct({min_hashes_sql}) AS kept")
            .selectExpr(
                *texts_df.columns, "posexplode_outer(kept) AS (ordinal, chosen)"
            )
            .selectExpr(
                "*",
                "shiftright(chosen, 32) AS fingerprint",
                f"int(chosen & {2**31 - 1}) AS place",
            )
            .selectExpr("*", f"least(place, {margin}) AS before")
            .selectExpr(
                "*",
                f"slice(words, place - before + 1, before + {max_length}) AS context",
            )
            .drop("words", "chosen")
        )

    def extended_hits(
        self, docs_df: DataFrame, items_df: DataFrame, lengths: Sequence[int]
    ) -> DataFrame:
        """Return (document, n_words, span, passage) for passages of the given `lengths` around each shared fingerprint.

        Every document gets a row, if necessary with a placeholder passage that matches no item and avoids join skew.
        """
        max_length = max(lengths)
        seeds_df = (
            self.fingerprints(
                items_df.filter(F.col("needed").isin(*lengths)), max_length
            )
            .select("fingerprint")
            .distinct()
        )
        seeds_df = materialize_with_join_hint(
            seeds_df.selectExpr("*", "true AS seeded")
        )
        joined_df = self.fingerprints(docs_df, max_length).join(
            seeds_df, "fingerprint", "left"
        )
        alignments = (
            f"struct({offset} AS back, {size} AS size)"
            for size in lengths
            for offset in range(size - self.gram + 1)
        )
        return (
            joined_df.filter("seeded OR coalesce(ordinal, 0) = 0")
            .selectExpr(
                "*", f"inline_outer(IF(seeded, array({', '.join(alignments)}), NULL))"
            )
            .selectExpr(
                "*",
                "IF(back <= before, slice(context, before - back + 1, size), NULL) AS words",
            )
            .selectExpr(
                "document",
                "n_words",
                "struct(place - back AS start, place - back + size(words) AS end) AS span",
                "coalesce(array_join(words, ' '), '#' || xxhash64(document)) AS passage",
            )
        )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return (document, n_words, spans, n_hit, item_ids) per document, given (item_id, text) benchmark rows.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. `spans`
    are the zero-based, end-exclusive word ranges of the document covered by matching windows. `n_hit`
    is the number of words in those spans, and `item_ids` lists the matching items.

    Null and empty texts have no words, and an item without words matches nothing. Items with a null id
    match but aren't listed. Documents are deduplicated by id and text, including those with a null id.
    An empty corpus produces no rows, an empty benchmark produces no hits, and other columns are ignored.
    """
    words = split_words(F.col("text")).alias("words")
    tokenized_df = docs_df.select(document_key(), words).selectExpr(
        "*", "size(words) AS n_words"
    )
    window_sizes = sorted(
        {window_words, *(size for size in SHORT_WINDOWS if size < window_words)}
    )
    items_df = benchmark_df.select("item_id", words).selectExpr(
        "*", f"least(size(words), {window_words}) AS needed"
    )
    lengths = sorted(
        size for (size,) in items_df.select("needed").distinct().collect() if size
    ) or [window_words]
    lengths_by_window = groupby(
        lengths, lambda length: max(size for size in window_sizes if size <= length)
    )
    hits_df = union_all(
        _Winnowing(size).extended_hits(tokenized_df, items_df, list(group))
        for size, group in lengths_by_window
    )

    passages_sql = "transform(sequence(1, size(words) - needed + 1), i -> array_join(slice(words, i, needed), ' '))"
    passages_df = items_df.selectExpr(
        "item_id", f"explode(array_distinct({passages_sql})) AS passage"
    ).filter("passage <> ''")
    distinct_passages_df = materialize_with_join_hint(
        passages_df.selectExpr("passage", "true AS shared").distinct()
    )
    shared_spans_sql = "collect_set(span) FILTER (WHERE shared)"
    contamination_df = aggregate(
        hits_df.join(distinct_passages_df, "passage", "left"),
        ["document"],
        n_words="bigint(max(n_words))",
        passages="collect_set(passage) FILTER (WHERE shared)",
        hit=f"sort_array(array_distinct(flatten(transform({shared_spans_sql}, s -> sequence(s.start, s.end - 1)))))",
    )
    span_starts_sql = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    inclusive_ends_sql = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans_sql = f"zip_with({span_starts_sql}, {inclusive_ends_sql}, (start, last) -> struct(start, last + 1 AS end)) AS spans"
    contamination_df = materialize(
        contamination_df.selectExpr(
            "document", "n_words", spans_sql, "bigint(size(hit)) AS n_hit", "passages"
        )
    )

    matched_items_df = contamination_df.selectExpr(
        "document", "explode(passages) AS passage"
    ).join(materialize_with_join_hint(passages_df), "passage")
    item_ids_df = aggregate(
        matched_items_df, ["document"], item_ids="sort_array(collect_set(item_id))"
    )
    return contamination_df.join(
        item_ids_df.hint("merge"), "document", "left"
    ).selectExpr(
        "document",
        "n_words",
        "spans",
        "n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all input columns."""
    return exclude_documents(
        docs_df,
        find_contamination(docs_df, benchmark_df, window_words).filter("n_hit > 0"),
    )
