"""Test PII and secret detection against a Python regex reference. All PII and secrets are synthetic."""

import base64
import hashlib
import random
import re
import string
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from duesbook.llm import queries, randomness
from duesbook.llm.expressions import running_totals
from duesbook.llm.pii import find_pii
from duesbook.llm.secret_scan import find_secrets
from duesbook.llm.spans import find_matches
from tests.llm.support import (
    assert_native_plan,
    make_documents,
    read_input_rows,
    edge_case_rows,
    with_colliding_columns,
)
from tests.support.rows import bag, make_df, physical_plan


def digits(match):
    return [int(char) for char in match[0] if char in string.digits]


def luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


PII = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}
SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
# Fragments of synthetic addresses, numbers and credentials.
FRAGMENTS = (
    """a@b.example _ c@ @ . .. - + +47 ( ) 1 25 255 256 007 10.0.0.1 4111111111111111 4111-1111 555 0100 å 😀
token TOKEN api_key ApiKey passwd ſecret = : " ' AKIA EXAMPLE0 0123456789abcdef deadbeef x""".split()
    + [" "] * 6
)


def reference_spans(text, rules):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def spans_by_text(spark, scan, texts):
    spans_by_id = dict(scan(make_documents(spark, enumerate(texts))).collect())
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize(("scan", "rules"), [(find_pii, PII), (find_secrets, SECRETS)])
def test_base_spans_match_reference_on_fuzzed_and_edge_case_texts(spark, scan, rules):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(800)
    ] + edge_case_rows()
    rows += [
        (-1, "a@b.c_d@e.f"),
        (-2, "token=secret = 0123456789ab"),
        (-3, "😀 1.2.3.4, secret:abcdefghijkl " * 1500),
    ]
    findings = scan(with_colliding_columns(make_documents(spark, rows))).collect()
    base_spans = [
        (row.doc_id, tuple(span[:3] for span in row.spans if span.kind in rules))
        for row in findings
    ]
    assert bag(base_spans) == bag(
        (doc_id, reference_spans(text, rules)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in base_spans for span in spans} == set(rules)
    assert scan(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("query", "rules"),
    [(queries.pii_findings, PII), (queries.secret_findings, SECRETS)],
)
def test_report_matches_reference_on_sample_documents(spark, folders, query, rules):
    def expected_row(doc_id, text):
        spans = reference_spans(text, rules)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    report = query(spark, folders["medium"])
    assert bag(report) == bag(
        expected_row(*row)
        for row in read_input_rows(folders["medium"], "documents", "doc_id", "text")
    )
    assert_native_plan(report)
    assert "Exchange" not in physical_plan(report)


def test_long_inputs_do_not_cause_stack_overflow_or_excessive_backtracking(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "z" * 300_000 + " @",
        "a@" + "b." * 150_000 + "c",
    ]
    for scan, kinds in [
        (find_pii, [[], [], [], ["email"]]),
        (find_secrets, [["hex"], [], [], []]),
    ]:
        assert [
            [span.kind for span in spans] for spans in spans_by_text(spark, scan, texts)
        ] == kinds


def test_pii_detection_uses_checksums_and_context(spark):
    # These numbers are synthetic.
    kinds_by_text = {
        "pay to GB82 WEST 1234 5698 7654 32 NOW": ["iban"],
        "pay to GB82 WEST 1234 5698 7654 33 NOW": [],
        "født 010101 12377": ["national_id"],
        "født 010101 12378": [],
        "SSN: 219-09-9999": ["ssn"],
        "SSN: 000-09-9999": [],
        "shelf 219-09-9999": [],
        "call (212) 555-0100 today": ["local_phone"],
        "rows (212) 555-0100 today": [],
        "call +1 (212) 555-0100 today": ["phone"],
    }
    findings = spans_by_text(spark, find_pii, list(kinds_by_text))
    assert [[span.kind for span in spans] for spans in findings] == list(
        kinds_by_text.values()
    )

    texts = [f"{word} 10.2.3.4" for word in ("version", "see", "server")]
    penalized, baseline, boosted = (
        spans[0].score for spans in spans_by_text(spark, find_pii, texts)
    )
    assert penalized < 0.5 < baseline < boosted


def test_keyword_applies_to_all_matches_within_context_window(spark):
    # These numbers are synthetic.
    kinds_by_text = {
        "SSN: 219-09-9999, 219-09-9998": ["ssn"] * 2,
        "219-09-9999, 219-09-9998 (SSN)": ["ssn"] * 2,
        "call (212) 555-0100 or (212) 555-0101": ["local_phone"] * 2,
        "SSN: 219-09-9999, 219-09-9998, 219-09-9997, 219-09-9996": ["ssn"] * 3,
    }
    findings = spans_by_text(spark, find_pii, list(kinds_by_text))
    assert [[span.kind for span in spans] for spans in findings] == list(
        kinds_by_text.values()
    )


@pytest.mark.parametrize("context", [0, 1, 5, 40])
def test_find_matches_returns_surrounding_context(spark, context):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["1", "2", " ", "å😀", "x" * 45], k=size))
        for size in range(80)
    ] + ["1234567" * 20]
    matches = find_matches(F.col("text"), "[0-9]", context)
    for text, actual in (
        make_documents(spark, enumerate(texts)).select("text", matches).collect()
    ):
        spans = [match.span() for match in re.finditer("[0-9]", text)]
        expected = [
            (text[max(start - context, 0) : start], text[end : end + context])
            for start, end in spans
        ]
        assert [(match.before, match.after) for match in actual] == expected


def test_randomness_checks_detect_generated_keys_in_every_encoding(spark):
    rng = random.Random(0)
    # These keys are randomly generated and are not real credentials.
    generators = {
        "hex": lambda: rng.randbytes(20).hex().upper(),
        "base32": lambda: base64.b32encode(rng.randbytes(30)).decode(),
        "base36": lambda: "".join(
            rng.choices(string.digits + string.ascii_lowercase, k=36)
        ),
        "base62": lambda: "test_"
        + "".join(rng.choices(string.digits + string.ascii_letters, k=32)),
        "base64": lambda: "+" + base64.b64encode(rng.randbytes(300)).decode(),
    }
    keys = [
        (encoding, generate_key())
        for encoding, generate_key in generators.items()
        for _ in range(60)
    ]
    findings = spans_by_text(
        spark, find_secrets, [f"use {key} here" for _, key in keys]
    )
    expected = [("random", 4, 4 + len(key), encoding) for encoding, key in keys]
    detected = [
        [span[:4] for span in spans] == [expected_span]
        for expected_span, spans in zip(expected, findings)
    ]
    assert sum(detected) >= 0.97 * len(keys)


def test_randomness_checks_ignore_non_random_tokens(spark):
    tokens = """internationalisation Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean
    getElementsByTagNameAndClass usr/local/lib/python3/site-packages/numpy MAX_CONNECTIONS_PER_HOST
    ten-things-to-do-in-2024-before-spring 123e4567-e89b-12d3-a456-426614174000 xxxxxxxxxxxxxxxxxxxxxxxx
    ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1""".split()
    assert spans_by_text(spark, find_secrets, tokens) == [[]] * len(tokens)


def test_each_statistic_is_standard_normal_on_random_tokens(spark):
    rng = random.Random(1)
    encoding = randomness.ENCODINGS[-1]
    tokens = make_df(
        spark,
        "token string",
        [("".join(rng.choices(encoding.alphabet, k=80)),) for _ in range(1500)],
    )
    token = F.col("token")
    encoding_col = encoding.literal()
    classes = F.call_function(
        "translate", token, encoding_col["alphabet"], encoding_col["class_codes"]
    )
    for statistic, col in [
        (randomness.uniformity_z, token),
        (randomness.serial_z, token),
        (randomness.runs_z, classes),
    ]:
        z = statistic(col, encoding_col)
        assert tuple(tokens.agg(F.avg(z), F.std(z)).first()) == pytest.approx(
            (0, 1), abs=0.1
        )


def test_benjamini_hochberg_cutoff_uses_step_up_procedure(spark):
    p_values = make_df(
        spark,
        "p array<double>",
        [([0.04],), ([0.04, 0.9],), ([0.04, 0.03, 0.049],), ([],)],
    )
    assert [
        row[0]
        for row in p_values.select(
            randomness.benjamini_hochberg_cutoff(F.col("p"), 0.05)
        ).collect()
    ] == [
        0.04,
        None,
        0.049,
        None,
    ]


def test_running_totals_across_chunk_boundaries(spark):
    arrays = [(list(range(size)),) for size in (1, 511, 512, 513, 1500)]
    totals = make_df(spark, "numbers array<int>", arrays).select(
        running_totals(F.col("numbers"))
    )
    assert [row[0] for row in totals.collect()] == [
        list(accumulate(numbers)) for (numbers,) in arrays
    ]
