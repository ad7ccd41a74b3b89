"""Tests for secret detection, linking and masking. All credentials and hosts are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from recenso.llm.credentials import find_secrets, mask_secrets
from recenso.llm.jobs import secret_findings
from tests.llm.corpora import make_documents_df, edge_case_rows, read_table_rows
from tests.support import assert_same_rows, final_plan

ACCESS_KEY = "AKIA" + "TEST" * 4
OPAQUE_TOKEN = "madeUpKey/" * 4
HEX = "0123456789abcdef"
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def expected_strong_findings(doc_id, text):
    findings = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = [
        sum(i == pattern_index for _, pattern_index, _ in findings)
        for i in range(len(STRONG_PATTERNS))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in findings).encode()).hexdigest(),
    )


def test_strong_findings_match_reference_on_sample_and_fuzzed_texts(
    spark, sample, tmp_path
):
    rng = random.Random(3)
    fragments = [
        "PassWord",
        "token",
        "to\N{KELVIN SIGN}en",
        "ApiKey",
        "AKIA",
        "Q7" * 7,
        "abcdef01",
    ]
    fragments += "==:: \"'\n\U0001f3d8é"
    rows = (
        read_table_rows(sample, "documents", "doc_id", "text")
        + edge_case_rows()
        + [(5000, f"{HEX} \U0001f3d8 " * 20_000)]
    )
    rows += [(2000 + n, "".join(rng.choices(fragments, k=80))) for n in range(1000)] * 2
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = secret_findings(spark, str(tmp_path))
    assert_same_rows(
        result.drop("spans"), [expected_strong_findings(*row) for row in rows]
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(result))


def test_strong_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [(1, f'\U0001f3d8 Token = "{HEX}"'), (2, "password = elevenchars")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:27,hex:11:27"
    expected = [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert_same_rows(secret_findings(spark, str(tmp_path)), expected)


LINKING_CASES = {
    f"{ACCESS_KEY} then {OPAQUE_TOKEN}": [
        ("access", ACCESS_KEY),
        ("opaque", OPAQUE_TOKEN),
    ],
    f"a checksum {OPAQUE_TOKEN}": [],
    "password: hunter2": [],
    "user=alice at https://db.example.test": [],
    "\U0001f3d8 user=alice\npassword: hunter2": [
        ("account", "alice"),
        ("assign", "hunter2"),
    ],
    "user=alice\n \npassword: hunter2": [],
    "[one]\nuser=alice\n[two]\npwd=h@nter!\nhost: db.example.test:5432": [
        ("passphrase", "h@nter!"),
        ("host", "db.example.test:5432"),
    ],
    "pwd=first1 pwd=second2": [],
    "see postgres://alice:hunter2@db.example.test/app.": [
        ("login", "alice:hunter2"),
        ("url", "db.example.test"),
    ],
    f"{ACCESS_KEY}{' ' * 200}{OPAQUE_TOKEN}": [
        ("access", ACCESS_KEY),
        ("opaque", OPAQUE_TOKEN),
    ],
    f"{OPAQUE_TOKEN}{' ' * 201}{ACCESS_KEY}": [("access", ACCESS_KEY)],
    f"login: bob {HEX * 100} client_id=app7": [
        ("account", "bob"),
        ("hex", HEX * 100),
        ("account", "app7"),
    ],
}


@pytest.mark.usefixtures("cluster_plans")
def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    texts = list(LINKING_CASES)
    actual = {text: [] for text in texts}
    for finding in (
        find_secrets(make_documents_df(spark, enumerate(texts)))
        .orderBy("start")
        .collect()
    ):
        text = texts[finding.document.doc_id]
        assert (
            text[finding.start : finding.end].encode()
            == text.encode()[finding.byte_start : finding.byte_end]
        )
        actual[text].append((finding.kind, text[finding.start : finding.end]))
    assert actual == LINKING_CASES


@pytest.mark.parametrize("broadcast_limit", [2**25, -1])
def test_masks_all_secrets_and_preserves_other_content(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("recenso.llm.corpus.BROADCAST_LIMIT_BYTES", broadcast_limit)
    masking_cases = {
        HEX: "[REDACTED]",
        f'é\U0001f3d8 token = "x-{HEX}-y" ñ {ACCESS_KEY}{HEX}.': 'é\U0001f3d8 token = "[REDACTED]" ñ [REDACTED].',
        "user=alice pwd=hunter2": "user=[REDACTED] pwd=[REDACTED]",
        f"{HEX} é " * 20_000: "[REDACTED] é " * 20_000,
    }
    rows = edge_case_rows() + [
        (doc_id, text) for doc_id in (906, None, None) for text in masking_cases
    ]
    docs = make_documents_df(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    result = mask_secrets(docs)
    assert result.dtypes == docs.dtypes
    expected_updates = {
        text: (masked_text, len(masked_text))
        for text, masked_text in masking_cases.items()
    }
    expected = [
        (doc_id, *expected_updates.get(text, (text, -1))) for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "text", "n_chars"), expected)
    assert find_secrets(result).collect() == []


def test_masking_handles_empty_input(spark):
    assert mask_secrets(make_documents_df(spark, [])).collect() == []
