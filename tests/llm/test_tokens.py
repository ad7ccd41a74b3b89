"""Tests that encoding with the word cache produces the same token IDs as tokenizing the full text."""

import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from recenso.llm.batches import iter_text_chunks, merge_partial_counts
from recenso.llm.jobs import PACKING_VOCABULARY, STORE_VOCABULARY
from recenso.llm.tokens import Encoder, resolve_vocabulary_path
from tests.llm.corpora import generate_prose

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0   　́\x00\x7f.,'!aZéΣİß7漢\U0001f3d8",
    "'s",
    "<|endoftext|>",
]


@cache
def encoder_and_tokenizer(name):
    tokenizer_json = Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, STORE_VOCABULARY])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encoder_matches_tokenizer_on_mixed_whitespace_and_unicode(name, texts):
    assert_same_ids(*encoder_and_tokenizer(name), texts)


def test_encoder_matches_tokenizer_after_cache_overflow(monkeypatch):
    monkeypatch.setattr("recenso.llm.tokens.CACHE_BYTES", 5000)
    for seed in range(5):
        assert_same_ids(
            *encoder_and_tokenizer(PACKING_VOCABULARY),
            [generate_prose(random.Random(seed), 600)]
        )


def test_encoder_falls_back_to_full_text_when_tokenizer_adds_prefix_space():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        Encoder(tokenizer.to_str()),
        tokenizer,
        [generate_prose(random.Random(0), 200), "", "a,b\nc"],
    )


def test_chunking_preserves_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr("recenso.llm.batches.CHUNK_BYTES", 10)
    texts = ["", "abc", "x" * 35, "", "defgh", "ijklmn", ""]
    chunks = [
        chunk.to_pylist()
        for chunk in iter_text_chunks([pa.array(texts), pa.array([], pa.string())])
    ]
    assert sum(chunks, []) == texts and len(chunks) > 2 and all(chunks)


def test_merge_partial_counts_preserves_totals_on_buffer_overflow(monkeypatch):
    monkeypatch.setattr("recenso.llm.batches.TALLY_ROWS", 4)
    count_tables = (
        pa.table({"values": range(size), "counts": [1] * size}) for size in range(1, 12)
    )
    partial_counts = pa.Table.from_batches(merge_partial_counts(count_tables))
    totals = (
        partial_counts.group_by("values")
        .aggregate([("counts", "sum")])
        .sort_by("values")
    )
    assert totals["counts_sum"].to_pylist() == list(range(11, 0, -1))
