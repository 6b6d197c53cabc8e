"""Test secret scanning against Python regular expressions and known random and structured tokens.

All credentials in this module are fake.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelwise.llm import jobs, secret_scan
from reelwise.llm.secret_scan import ENCODINGS
from tests.llm.corpus import ODD_TEXTS, documents, generate_text, with_clashing_columns
from tests.support import read_parquet

HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
HIGH_ENTROPY_TOKEN = "q7Zp2LmX9vRt4KbW8sYd1NcF6hJg3TaE"
STRUCTURED_STRINGS = [
    "donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "THIS_IS_A_LONG_CONSTANT_NAME",
    "usr/local/share/applications/defaults",
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1",
    "-" * 40,
    "12345678901234567890",
]


def base_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_on_sample_data(spark, sample):
    texts = read_parquet(f"{sample}/documents.parquet").set_index("doc_id").text
    report_df = jobs.secret_report(spark, sample)
    rows = report_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = base_spans(texts[row.doc_id], whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    text = f'😀 Token = "{HEX_DIGEST}" passwd:12345 apikey=AKIA{"C" * 16}'
    documents(spark, {1: text}).write.parquet(str(tmp_path / "documents.parquet"))
    row = jobs.secret_report(spark, str(tmp_path)).first()
    serialized_spans = "assign:2:51,hex:11:51,assign:66:93,access:73:93"
    assert row[1:5] == (2, 1, 1, hashlib.sha256(serialized_spans.encode()).hexdigest())
    assert [
        span for span in row.spans.split(",") if not span.startswith("random")
    ] == serialized_spans.split(",")


def test_pattern_spans_on_edge_case_rows(spark):
    texts = [
        *ODD_TEXTS,
        f"😀é API_KEY' : \"{HEX_DIGEST}\" AKIA{'B' * 15} AKIA{'C' * 16} {HEX_DIGEST[:23]} {HEX_DIGEST[:24]}",
        "token=token = abcdefg passwd:12345 Secret=123456 toKen=abcdefgh",
        generate_text(1, 30_000) + f" {HEX_DIGEST}\n" * 3000,
        "a" * 200_000,
    ]
    records = [*enumerate(texts), (None, texts[8]), (8, texts[8])]
    rows = secret_scan.scan_secrets(
        with_clashing_columns(documents(spark, records), "spans", "token")
    ).collect()
    actual = Counter(
        (row.doc_id, *(tuple(span) for span in row.spans if span.kind != "random"))
        for row in rows
    )
    assert actual == Counter((i, *base_spans(text)) for i, text in records)


def test_detects_random_tokens_and_ignores_structured_strings(spark):
    rng = random.Random(0)
    alphabets = [alphabet for _, alphabet in ENCODINGS.values()]
    secrets = [
        "".join(rng.choices(alphabet, k=k))
        for alphabet in alphabets
        for k in (24, 40, 90)
        for _ in range(25)
    ]
    texts = dict(
        enumerate(f"é {token}." for token in secrets + 20 * STRUCTURED_STRINGS)
    )
    rows = secret_scan.scan_secrets(documents(spark, texts)).collect()
    detected = {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "random"
    }
    assert detected <= set(secrets)
    assert len(detected) >= 0.98 * len(secrets)


def test_randomness_p_values_match_reference_formulas(spark):
    token = "00112233445566778899aabbccddeeff0f1e2d3c4b5a"
    values = np.array([int(symbol, 16) for symbol in token]) - 7.5
    n = len(token)
    n_sign_changes = np.sum(values[1:] * values[:-1] < 0)
    n_digits = sum(symbol.isdigit() for symbol in token)
    z_scores = {
        "runs": (2 * n_sign_changes - (n - 1)) / math.sqrt(n - 1),
        "serial": values[1:] @ values[:-1] / 21.25 / math.sqrt(n - 1),
        "kinds": (n_digits - n * 10 / 16) / math.sqrt(n * 10 / 16 * 6 / 16),
    }
    p_values = (
        documents(spark, {1: token})
        .select(secret_scan.run_randomness_tests(col("text")))
        .first()[0]
    )
    for test_name, z in z_scores.items():
        assert p_values[test_name] == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=0.03
        )
    assert p_values.symbols > 0.99


def test_borderline_token_is_ignored_only_when_its_class_is_mostly_structured(spark):
    rng = random.Random(1)
    borderline_token = "getElementsByTagName"
    word = "internationalization"
    secrets = ["".join(rng.choices(ENCODINGS["base62"][1], k=20)) for _ in range(50)]
    for other_tokens, should_detect in (
        ([word] * 50, False),
        (secrets + [word * 3] * 500, True),
    ):
        scanned_df = secret_scan.scan_secrets(
            documents(spark, list(enumerate([borderline_token, *other_tokens])))
        )
        assert bool(scanned_df.where("doc_id = 0").first().spans) == should_detect


def test_redaction_replaces_each_merged_span_once(spark):
    texts = {
        1: f'😀 token = "{HEX_DIGEST}" and {HIGH_ENTROPY_TOKEN}',
        2: f"{HEX_DIGEST} {HEX_DIGEST}.",
        3: generate_text(3, 20),
        4: None,
        5: "",
    }
    docs = with_clashing_columns(documents(spark, texts), "spans")
    redacted_df = secret_scan.redact(docs, "#")
    expected = texts | {1: '😀 token = "#" and #', 2: "# #."}
    assert redacted_df.dtypes == docs.dtypes
    assert {row.doc_id: (row.text, row.n_chars) for row in redacted_df.collect()} == {
        i: (text, len(text or "")) for i, text in expected.items()
    }


def test_empty_table(spark):
    assert not secret_scan.scan_secrets(documents(spark, {})).collect()
