"""Tests for bin completion against exhaustive search, and for packed sequences against tokenizer output."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from recenso.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    plan_bins,
)
from recenso.llm.jobs import PACKING_VOCABULARY, packed_pieces
from recenso.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from recenso.llm.tokens import resolve_vocabulary_path
from recenso.session import summary_frame
from tests.llm.corpora import make_documents_df, edge_case_rows, read_table_rows
from tests.support import assert_same_rows


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count, using dynamic programming to minimize (bins, last bin fill) per subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (*best[subset ^ 1 << n], length)
            for n, length in enumerate(lengths)
            if subset >> n & 1
        )
        best.append(
            min(
                (bins, fill + n) if fill + n <= capacity else (bins + 1, n)
                for bins, fill, n in transitions
            )
        )
    return best[-1][0]


def naive_best_fit_bin_count(lengths, capacity):
    residuals = []
    for length in sorted(lengths, reverse=True):
        residual = min(
            (residual for residual in residuals if residual >= length), default=capacity
        )
        if residual < capacity:
            residuals.remove(residual)
        residuals.append(residual - length)
    return len(residuals)


def assert_valid_packing(plan, histogram, capacity):
    packed_counts = Counter()
    for pattern, bin_count in plan.items():
        assert sum(pattern) <= capacity
        packed_counts.update(
            {length: count * bin_count for length, count in Counter(pattern).items()}
        )
    assert packed_counts == histogram


def test_small_plans_are_optimal_and_often_beat_best_fit():
    rng, improved_count = random.Random(0), 0
    for _ in range(300):
        capacity = rng.choice([20, 33, 100])
        lengths = [
            rng.randint(capacity // 6, capacity * 3 // 5)
            for _ in range(rng.randrange(7, 11))
        ]
        plan = plan_bins(Counter(lengths), capacity)
        counts = np.bincount(lengths, minlength=capacity + 1)
        assert_valid_packing(plan, Counter(lengths), capacity)
        assert (
            bin_count_lower_bound(counts)
            <= plan.total()
            == optimal_bin_count(lengths, capacity)
        )
        assert best_fit_decreasing(counts).total() == naive_best_fit_bin_count(
            lengths, capacity
        )
        improved_count += plan.total() < best_fit_decreasing(counts).total()
    assert improved_count > 10


def test_plan_is_optimal_for_best_fit_worst_case_at_scale():
    histogram = {51: 6 * 10**11, 27: 6 * 10**11, 26: 6 * 10**11, 23: 12 * 10**11}
    assert plan_bins(histogram, 100) == {
        (51, 26, 23): 6 * 10**11,
        (27, 27, 23, 23): 3 * 10**11,
    }
    greedy_plan = plan_bins(histogram, 100, search_steps=0)
    assert_valid_packing(greedy_plan, histogram, 100)
    assert greedy_plan.total() == 11 * 10**11


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_VOCABULARY))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_packed_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


def test_sample_packing_is_lossless_and_no_worse_than_best_fit(spark, sample):
    expected = list(
        expected_pieces(read_table_rows(sample, "documents", "doc_id", "text"), 1024)
    )
    packed_rows = packed_pieces(spark, sample).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert len(
        validate_packed_sequences(packed_rows, 1024)
    ) <= naive_best_fit_bin_count([piece[3] for piece in expected], 1024)


@pytest.mark.usefixtures("cluster_plans")
def test_assembles_sequences_with_edge_cases_and_skewed_lengths(spark):
    rows = edge_case_rows() + [(doc_id, "the same few words") for doc_id in range(600)]
    packed_df = pack_pieces(
        split_into_pieces(
            make_documents_df(spark, rows),
            resolve_vocabulary_path(PACKING_VOCABULARY),
            64,
        ),
        64,
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), list(expected_pieces(rows, 64))
    )
    expected = [
        (
            sequence_id,
            b"".join(p.ids for p in pieces),
            [p.doc_id for p in pieces],
            [p.offset for p in pieces],
        )
        for sequence_id, pieces in validate_packed_sequences(
            packed_df.collect(), 64
        ).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                make_documents_df(spark, []),
                resolve_vocabulary_path(PACKING_VOCABULARY),
            )
        ).collect()
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    rows = [(1, 0, 11), (2, 0, None), (3, 0, 0), (4, 0, 10)]
    pieces_df = summary_frame(spark, rows, "doc_id long, piece int, length long")
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, capacity=10)
