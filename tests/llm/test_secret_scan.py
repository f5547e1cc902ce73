"""Tests for secret scanning: parity with Python's `re` and incremental scans using the ledger."""

import hashlib
import random
import re

from pyspark.sql.functions import explode, lit, size

from clicksieve.llm.queries import secret_findings
from clicksieve.llm.secret_scan import (
    RULES,
    Rule,
    open_ledger,
    scan_secrets,
    update_ledger,
)
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_column_by_key,
    table,
)

# All credentials in this file are dummy test values.
ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n",
    "web_token": f"eyJ{'x' * 9}.{'y' * 9}.{'z' * 9}",
    "url_password": "://nobody:madeup@",
    "github_token": f"ghp_{'X' * 36}",
    "slack_token": f"xoxb-{'X' * 12}",
}

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
BASELINE_RULES = [
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
VERSIONS_SCHEMA = "path string, revision int, text string"


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), match.end(), kind)
        for kind, pattern, group, min_length in BASELINE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_corpus_findings_match_reference(spark, medium_dir):
    rows = collect_by_id(secret_findings(spark, medium_dir))
    for doc_id, text in read_column_by_key(medium_dir).items():
        spans = reference_spans(text)
        spans_str = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(span[2] == kind for span in spans) for kind, *_ in BASELINE_RULES]
        assert rows[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )
    assert any(row.spans for row in rows.values())


def test_spans_match_reference_on_edge_case_and_long_texts(spark, output_dir):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "=",
        ": ",
        '"',
        "abcde",
        "f",
        " ",
        "😀",
        ACCESS[:19],
        HEX[:23],
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        f"é {HEX} " * 20_000,
        "a" * 500_000,
    ]
    rows = collect_by_id(
        scan_secrets(make_documents(spark, enumerate(texts)), output_dir)
    )
    for doc_id, text in enumerate(texts):
        assert [finding[:3] for finding in rows[doc_id].findings] == sorted(
            reference_spans(text)
        )


def test_detects_known_secret_formats(spark, output_dir):
    docs_df = make_documents(
        spark, enumerate(f"<{secret}>" for secret in SAMPLE_SECRETS.values())
    )
    detected = {
        finding.kind: row.text[finding.start : finding.end]
        for row in scan_secrets(docs_df, output_dir).collect()
        for finding in row.findings
    }
    assert detected == SAMPLE_SECRETS


def test_scans_only_new_blob_rule_pairs(spark, output_dir):
    ledger = open_ledger(spark, output_dir)
    history = [("a.cfg", 1, ACCESS), ("a.cfg", 2, "removed"), ("copy.cfg", 1, ACCESS)]
    assert update_ledger(table(spark, history, VERSIONS_SCHEMA), ledger) == 2 * len(
        RULES
    )
    assert update_ledger(table(spark, history, VERSIONS_SCHEMA), ledger) == 0

    versions_df = table(
        spark, [*history, ("a.cfg", 3, ACCESS), ("b.cfg", 1, HEX)], VERSIONS_SCHEMA
    )
    assert update_ledger(versions_df, ledger) == len(RULES)
    updated_rules = [
        Rule("hex", "[0-9a-f]{40,}") if rule.kind == "hex" else rule for rule in RULES
    ]
    assert update_ledger(versions_df, ledger, updated_rules) == 3

    def collect_findings(rules) -> list[tuple]:
        scanned_df = scan_secrets(versions_df, output_dir, rules)
        return collect_sorted(
            scanned_df.select("path", "revision", explode("findings.kind"))
        )

    access_key_findings = [
        ("a.cfg", 1, "access"),
        ("a.cfg", 3, "access"),
        ("copy.cfg", 1, "access"),
    ]
    assert collect_findings(updated_rules) == access_key_findings
    assert collect_findings(RULES) == sorted(
        [*access_key_findings, ("b.cfg", 1, "hex")]
    )
    assert ledger.latest().number == 3
    assert ACCESS not in str(ledger.read().collect())


def test_handles_edge_case_rows_and_column_collisions(spark, output_dir):
    assert scan_secrets(make_documents(spark, []), output_dir).count() == 0
    docs_df = make_documents(spark, [(1, HEX), (1, HEX), (None, HEX), (2, None)])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["blob", "findings", "rules"], lit("mine"))
    )
    result_df = scan_secrets(docs_df, output_dir).select(
        "doc_id", size("findings"), "rules"
    )
    assert collect_sorted(result_df) == [
        (1, 1, "mine"),
        (1, 1, "mine"),
        (2, 0, "mine"),
        (None, 1, "mine"),
    ]
