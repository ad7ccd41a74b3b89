"""Tests for the unigram model against its formula, and for context mixing on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recenso.llm.context_mixing import train_context_mixing
from recenso.llm.jobs import language_model_scores
from recenso.llm.unigram import count_words, score_unigram
from tests.llm.corpora import (
    make_documents_df,
    is_held_out,
    edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_same_rows

UNIGRAM_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def expected_unigram_scores(rows, train_rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def test_language_model_scores_on_sample(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    result = language_model_scores(spark, sample).toArrow()
    train_rows = [row for row in rows if not is_held_out(row[0], 10)]
    assert_same_rows(
        result.select(UNIGRAM_COLUMNS), list(expected_unigram_scores(rows, train_rows))
    )
    assert_same_rows(
        result.select(["doc_id", "held_out"]),
        [(doc_id, is_held_out(doc_id, 10)) for doc_id, _ in rows],
    )
    held_out = result.filter(result["held_out"])
    assert (
        np.median(held_out["bits_per_byte"]) < 2.6
        and max(result["score"].to_pylist()) < 0
    )


@pytest.mark.parametrize(
    "frequent_bytes", [0, 3000, 2**25], ids=["all joined", "some joined", "none joined"]
)
def test_unigram_edge_case_scores_are_independent_of_broadcast_size(
    spark, frequent_bytes
):
    rows = edge_case_rows()
    train_rows = edge_case_rows()[:7]
    result = score_unigram(
        make_documents_df(spark, rows),
        count_words(make_documents_df(spark, train_rows)),
        frequent_bytes,
    )
    assert_same_rows(
        result.select(UNIGRAM_COLUMNS), list(expected_unigram_scores(rows, train_rows))
    )


def test_scores_with_empty_training_set(spark):
    empty_df = make_documents_df(spark, [])
    rows = [(1, "Two  words"), (2, None)]
    scored_df = make_documents_df(spark, rows).withColumn(
        "mixed", train_context_mixing(empty_df).score()
    )
    result = score_unigram(scored_df, count_words(empty_df))
    assert_same_rows(
        result.select(UNIGRAM_COLUMNS), list(expected_unigram_scores(rows, []))
    )
    assert_same_rows(
        result.selectExpr("mixed.n_bytes", "round(mixed.bits_per_byte, 5)"),
        [(10, 8.0), (1, 8.0)],
    )
    assert score_unigram(empty_df, count_words(empty_df)).collect() == []


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = edge_case_rows() + [
        (doc_id, generate_prose(rng, 200)) for doc_id in range(200)
    ]
    return train_context_mixing(make_documents_df(spark, rows), shard_grams=30_000)


def test_bits_per_byte_is_below_byte_entropy_for_prose_and_high_for_scrambled_text(
    spark, model
):
    rng = random.Random(5)
    text = generate_prose(rng, 500)
    # Intentionally shuffle the same characters into a random order.
    scrambled = "".join(rng.sample(text, len(text)))
    rows = [(1, text), (2, scrambled), (3, text.replace(" ", " \t")), *edge_case_rows()]
    scores = dict(
        make_documents_df(spark, rows).select("doc_id", model.score()).collect()
    )
    byte_probs = np.array(list(Counter(text.lower().encode()).values())) / len(
        text.encode()
    )
    assert (
        scores[1].bits_per_byte < 0.6 * -(byte_probs @ np.log2(byte_probs))
        and scores[2].bits_per_byte > 6
    )
    assert scores[1] == scores[3] and scores[900] == scores[901] == scores[902]
    assert scores[1].log10_probability == pytest.approx(
        -scores[1].bits_per_byte * scores[1].n_bytes * math.log10(2)
    )


@pytest.mark.parametrize("context", [b" bado", b"\n" * 5, b"\xff\x00#q7"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    assert np.exp2(-model._costs(ngrams) / 2**24).sum() == pytest.approx(1, abs=1e-4)


def test_score_is_independent_of_batching_and_window_size(model, monkeypatch):
    texts = pa.array(
        [generate_prose(random.Random(seed), seed * 20) for seed in range(6)]
    )
    unbatched_scores = [
        model._measure(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]
    monkeypatch.setattr("recenso.llm.context_mixing._WINDOW_BYTES", 37)
    assert model._measure(texts).to_pylist() == unbatched_scores
