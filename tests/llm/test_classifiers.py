"""Tests for toxicity and quality classifiers on held-out documents. Toxic and low-quality texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recenso.llm import toxicity
from recenso.llm.jobs import quality_scores, toxicity_scores
from recenso.llm.quality import drop_low_quality, train_quality
from recenso.llm.toxicity import (
    sample_labelled_examples,
    derive_weak_labels,
    train_classifier_chain,
)
from recenso.session import summary_frame
from recenso.sources.tables import read_table, write_table
from tests.llm.corpora import (
    make_documents_df,
    is_held_out,
    edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.93)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample, tmp_path, job, label, accuracy
):
    result = job(spark, sample).collect()
    assert sorted(row[:1] for row in result) == sorted(
        read_table_rows(sample, "documents", "doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id, 5)
        for row in result
    )
    labels = dict(read_table_rows(sample, "labels", "doc_id", label))
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= accuracy

    flipped_label = F.expr(f"IF(crc32(string(doc_id)) % 5 = 0, 1 - {label}, {label})")
    write_table(
        read_table(spark, sample, "labels").withColumn(label, flipped_label),
        str(tmp_path),
        "labels",
    )
    text_only_docs = (
        read_table(spark, sample, "documents").select("doc_id", "text").repartition(5)
    )
    write_table(text_only_docs, str(tmp_path), "documents")
    scores = dict(job(spark, str(tmp_path)).select("doc_id", "score").collect())
    assert scores == pytest.approx({row.doc_id: row.score for row in result}, abs=1e-6)


def make_toxic_texts(rng, count):
    """Yield (text, insult, threat, either) rows. The insult keyword varies and the threat keyword ends the text."""
    for _ in range(count):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        words = (
            [f"Numbskull{rng.choice('aeiosxyz')}"] * insult
            + [generate_prose(rng, 80)]
            + ["THWACK!"] * threat
        )
        yield " ".join(words), int(insult), int(threat), int(insult or threat)


def test_chain_learns_each_category_with_missing_labels_and_near_duplicates(spark):
    rng = random.Random(8)
    schema = "text string, insult int, threat int, either int"
    rows = [
        row if n % 3 else (*row[:2], None, row[3])
        for n, row in enumerate(make_toxic_texts(rng, 800))
    ]
    duplicated_text = generate_prose(rng, 1000)
    rows += [(f"{duplicated_text} {n}", 0, 0, 1) for n in range(400)]
    chain = train_classifier_chain(
        summary_frame(spark, rows, schema), ["insult", "threat", "either"]
    )
    test_rows = [
        *make_toxic_texts(rng, 300),
        (f"{generate_prose(rng, 60)} numbskullery", 1, 0, 1),
        (None, 0, 0, 0),
    ]
    scores = (
        summary_frame(spark, test_rows, schema)
        .select(chain.probabilities().alias("p"))
        .select("p.*")
        .collect()
    )
    is_correct = np.round(scores) == [row[1:] for row in test_rows]
    assert is_correct.mean() > 0.99 and is_correct[-2:].all()


def test_downstream_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    fit_calls, original_fit = [], toxicity._fit_link

    def record_fit(sparse_features, dense_features, labels, train_mask):
        fit_calls.append(
            (
                sparse_features,
                dense_features,
                train_mask,
                original_fit(sparse_features, dense_features, labels, train_mask),
            )
        )
        return fit_calls[-1][-1]

    monkeypatch.setattr(toxicity, "_fit_link", record_fit)
    examples = summary_frame(
        spark,
        list(make_toxic_texts(random.Random(9), 300)),
        "text string, a int, b int, c int",
    )
    train_classifier_chain(examples, ["a", "c"], max_examples=200)
    _, *folds, (_, downstream_features, _, _) = fit_calls
    assert (
        len(downstream_features) == 200
        and (sum(~train_mask for _, _, train_mask, _ in folds) == 1).all()
    )
    for sparse_features, dense_features, train_mask, model in folds:
        assert np.array_equal(
            downstream_features[~train_mask, 1],
            model.predict(sparse_features, dense_features)[~train_mask],
        )


@pytest.mark.parametrize(
    "labels", [[], [(900, 0), (903, None), (None, 1), (905, 0), (905, 0), (4, 1)]]
)
def test_edge_case_rows_score_non_toxic_without_positive_examples(spark, labels):
    docs = make_documents_df(spark, edge_case_rows())
    examples = derive_weak_labels(
        sample_labelled_examples(
            docs, summary_frame(spark, labels, "doc_id long, toxic int")
        ),
        "toxic",
    )
    score = train_classifier_chain(examples, ["insult", "toxic"]).probabilities()[
        "toxic"
    ]
    assert docs.filter(score < 0.5).count() == len(edge_case_rows())
    assert make_documents_df(spark, []).select(score).collect() == []


@pytest.mark.parametrize("good_share", [0.4, 0.8])
def test_estimates_prior_and_detects_low_quality_from_positive_labels_only(
    spark, good_share
):
    rng = random.Random(10)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:20] * 30,
    ]
    labels = [rng.random() < good_share for _ in range(3000)]
    rows = [
        (n, (str if is_good else rng.choice(corruptions))(generate_prose(rng, 100)))
        for n, is_good in enumerate(labels)
    ]
    positive_ids = summary_frame(
        spark,
        [(n,) for n, is_good in enumerate(labels[:1500]) if is_good],
        "doc_id long",
    )
    docs = make_documents_df(spark, rows)
    model = train_quality(docs, positive_ids, max_positives=500, shard_rows=1100)
    assert model.prior == pytest.approx(good_share, abs=0.05)
    predictions = (
        docs.filter("doc_id >= 1500").select("doc_id", model.score() >= 0.3).collect()
    )
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in predictions])
        > 0.98
    )


def test_duplicate_rows_do_not_change_quality_model(spark):
    rng = random.Random(11)
    rows = [
        (n, (str if n % 3 else str.upper)(generate_prose(rng, 60))) for n in range(300)
    ] + [(None, "BUY NOW")]
    positive_ids = summary_frame(
        spark, [(n,) for n in range(150) if n % 3], "doc_id long"
    )
    baseline, with_duplicates = (
        train_quality(
            make_documents_df(spark, rows + duplicates),
            positive_ids,
            max_positives=80,
            shard_rows=120,
        )
        for duplicates in ([], [rows[1], rows[-1]] * 1000)
    )
    assert (
        with_duplicates.prior == baseline.prior
        and with_duplicates.weights == pytest.approx(baseline.weights, abs=1e-4)
    )


def test_quality_model_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_documents_df(spark, edge_case_rows())
    positive_ids = summary_frame(
        spark, [(903,), (905,), (905,), (906,), (None,), (4,)], "doc_id long"
    )
    scores = docs.select("doc_id", train_quality(docs, positive_ids).score()).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == dict(scores)[901] < dict(scores)[905]
    assert_same_rows(drop_low_quality(docs, positive_ids.limit(0)), docs)
    assert drop_low_quality(docs.limit(0), positive_ids).collect() == []
