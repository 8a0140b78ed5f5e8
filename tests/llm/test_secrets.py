"""Tests for secret scanning against a Python regex reference and held-out tokens. All credentials are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from supplyplan.llm.queries import read, secret_report
from supplyplan.llm.secrets import (
    build_weakly_labelled_samples,
    fit_randomness_model,
    redacted,
    scan_secrets,
)
from tests.llm.corpus import documents, keeps_extras, with_conflicting_columns

RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def reference_findings(text):
    findings = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, regex, group, min_length) in enumerate(RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, end, kind in findings]


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return fit_randomness_model(
        build_weakly_labelled_samples(
            read(spark, sample_data / "sf0.001", "documents"), generated=1000
        )
    )


def test_report_matches_reference_findings(spark, tmp_path):
    rng = random.Random(7)
    parts = [
        "token",
        "ApiKey",
        "secret=",
        " ",
        "= ",
        '":"',
        "short",
        "AKIA",
        "QWERTY12",
        "0123456789abcdef",
        "😀é",
        "ſ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(300)]
    texts += [None, "", "token=secret = abcdefghij", f"é token: {'ab' * 16}\n" * 5000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = secret_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_findings(texts[row.doc_id])
        assert [
            finding
            for finding in row.spans.split(",")
            if finding and not finding.startswith("random")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(finding.startswith(kind) for finding in expected) for kind, *_ in RULES
        ]


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    documents(spark, [f"😀 Token = '{'a' * 32}' passwd:short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    row = secret_report(spark, str(tmp_path)).first()
    expected_spans = "assign:2:43,hex:11:43"
    assert [
        finding for finding in row.spans.split(",") if not finding.startswith("random")
    ] == expected_spans.split(",")
    assert row[1:5] == (1, 0, 1, hashlib.sha256(expected_spans.encode()).hexdigest())


def test_randomness_model_distinguishes_keys_from_identifiers(spark, model):
    rng = random.Random(8)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789abcdef",
    )
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 31)))
        for alphabet in alphabets
        for _ in range(50)
    ]
    identifiers = """
        getElementsByTagNameInternal MAXIMUM_RETRY_ATTEMPTS_ALLOWED internationalization usr/local/share/dictionaries
        reconcile_monthly_invoices_2024 TransactionRollbackHandler background-attachment-fixed 12345678901234567890123
    """.split()
    rows = scan_secrets(
        documents(spark, [f"see {token}." for token in keys + identifiers]), model
    ).collect()
    detected = {
        row.text[finding.start : finding.end]
        for row in rows
        for finding in row.secrets
        if finding.kind == "random"
    }
    assert len(detected & set(keys)) >= 0.97 * len(keys) and detected <= set(keys)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [f"😀 token = '{'1f' * 20}' é\n{'2e' * 16}"] * 2 + ["clean", "", None]
    scanned_df = scan_secrets(
        with_conflicting_columns(
            documents(spark, texts, [1, 1, None, 2, 3]), "Secrets"
        ),
        model,
    )
    rows = scanned_df.withColumn(
        "text", redacted(col("text"), col("secrets"))
    ).collect()
    assert [row.text for row in rows] == ["😀 token = '[SECRET]' é\n[SECRET]"] * 2 + [
        "clean",
        "",
        None,
    ]
    assert all(map(keeps_extras, rows))


def test_handles_empty_input(spark):
    invalid_samples_df = spark.createDataFrame(
        [(None, True), ("a", None)], "token string, is_random boolean"
    )
    untrained_model = fit_randomness_model(invalid_samples_df)
    assert set(untrained_model.millibits) == {0}
    assert scan_secrets(documents(spark, []), untrained_model).isEmpty()
