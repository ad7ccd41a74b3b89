"""Tests that winnowing finds exactly the same matches as a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from recenso.llm.decontamination import drop_contaminated, find_contamination
from recenso.llm.jobs import benchmark_contamination
from recenso.session import summary_frame
from tests.llm.corpora import make_documents_df, edge_case_rows, read_table_rows
from tests.support import assert_same_rows, run_sql_definition, final_plan


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_matches(rows, items, ngram_size=10):
    """Yield (doc_id, word count, matched positions, matched item ids) for each distinct row."""
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in set(rows)):
        spans = [
            range(start, start + n)
            for n in lengths
            for start in range(len(words) - n + 1)
        ]
        matches = [
            (span, item_ids)
            for span in spans
            if (item_ids := ngram_index.get(words[span.start : span.stop]))
        ]
        positions = sorted({position for span, _ in matches for position in span})
        yield doc_id, len(words), positions, sorted(
            {item_id for _, item_ids in matches for item_id in item_ids} - {None}
        )


def make_benchmark_df(spark, items):
    return summary_frame(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS words", "2 AS needed"
    )


def assert_matches_brute_force(spark, rows, items, ngram_size=10):
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), ngram_size
    ).collect()
    hits = [
        [position for span in row.spans for position in range(*span)] for row in result
    ]
    assert [row.n_hit for row in result] == list(map(len, hits))
    actual = [
        (row.document.doc_id, row.n_words, positions, row.item_ids)
        for row, positions in zip(result, hits)
    ]
    assert_same_rows(actual, list(brute_force_matches(rows, items, ngram_size)))


def test_sample_matches_reference_without_python_udfs(spark, sample, monkeypatch):
    # Disable checkpointing so the plan shows the full lineage from the input texts.
    monkeypatch.setattr("recenso.llm.decontamination.materialize", lambda df: df)
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    items = read_table_rows(sample, "benchmark", "item_id", "text")
    expected = []
    for doc_id, num_words, positions, item_ids in brute_force_matches(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, num_words, len(positions), len(item_ids), digest, bool(positions))
        )
    result = benchmark_contamination(spark, sample)
    assert_same_rows(result, expected)
    assert_same_rows(result, run_sql_definition("benchmark_contamination", sample))
    assert any(row[-1] for row in expected) and not re.search(
        "Python|Arrow|Pandas", final_plan(result)
    )


@pytest.mark.parametrize(
    ("size", "broadcast_limit"), [(10, 2**25), (10, -1), (6, 2**25)]
)
def test_matches_brute_force_with_small_vocabulary_and_varied_item_lengths(
    spark, monkeypatch, size, broadcast_limit
):
    monkeypatch.setattr("recenso.llm.corpus.BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(size)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "A", "a", "b", "É"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [(n, generate_text(n % 19)) for n in range(60) if n % 19 > 4]
    items += [(60, "x"), (61, "É É"), (62, "b b b"), (63, "b É b É")]
    assert_matches_brute_force(
        spark,
        [(n, generate_text(n % 70) + rng.choice(["", "", "X"])) for n in range(280)],
        items,
        size,
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rows = edge_case_rows()
    long_doc_words = rows[3][1].split()
    items = [
        (1, None),
        (2, " ... "),
        (None, "ONE!"),
        (4, "école"),
        (5, "\N{KELVIN SIGN} A\xa0B"),
        (6, "k"),
    ]
    items += [
        (7, " ".join(long_doc_words[-10:])),
        (7, rows[5][1]),
        (8, " ".join(long_doc_words[500:3000])),
    ] * 2
    items += [
        (9, " ".join([*long_doc_words[:9], "other"])),
        (10, rows[7][1]),
        (11, rows[9][1]),
    ]
    assert_matches_brute_force(spark, rows, items)

    docs = make_documents_df(spark, rows)
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [*rows[:3], rows[8], rows[10]]
    )


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "word")])
    assert_matches_brute_force(spark, [(1, "word")], [])


def test_repeated_shared_template_match_is_not_extended_per_item(spark):
    template = "which of the following is the best answer to this "
    items = summary_frame(
        spark,
        [(n, f"{template}q{n}") for n in range(5000)],
        "item_id long, text string",
    )
    docs = make_documents_df(
        spark,
        [(1, template * 10_000), (2, "which of the following is wrong " * 10_000)],
    )
    result = find_contamination(docs, items).select(
        "document.doc_id", "n_hit", "item_ids"
    )
    assert sorted(map(tuple, result.collect())) == [
        (1, 100_000, list(range(5000))),
        (2, 0, []),
    ]
