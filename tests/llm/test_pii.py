"""Tests for PII detection by rules and learned contexts. All PII and secrets are synthetic."""

import re
from collections import Counter
from hashlib import sha1, sha256
from random import Random

import pytest

from starloom.llm import queries
from starloom.llm.pii import BootstrapConfig, detect_pii, redacted_text
from starloom.llm.pii_rules import extract_mentions, find_rule_matches
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_rule_spans_match_reference_regexes():
    rng = Random(1)
    fragments = [
        "a",
        "é",
        "@",
        "x.y",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        "0",
        "1.2",
        "255",
        "256",
        "4111",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0000", "1.2.3.4"]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert find_rule_matches(text) == find_reference_spans(text), text


@pytest.mark.parametrize("piece", ["a", "7", "1.", "+1", "a@", "1 ", "a.", "( "])
def test_long_repetitive_input_takes_linear_time(piece):
    text = piece * 200_000 + "z 1"
    assert all(
        mention["value"] == text[mention["start"] : mention["end"]]
        for mention in extract_mentions(text)
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Documents where phone numbers bootstrap one context, whose matches bootstrap a second."""
    rng = Random(2)
    sentences = [
        *(f"call me at +1 (555) 010-{n:04d}" for n in range(80)),
        *(f"call me at 555-{n:04d}" for n in range(15)),
        *(f"her extension is 555-{n:04d}" for n in range(15)),
        "her extension is 77-88-99",
        *(f"invoice number {n:08d}" for n in range(20)),
        "invoice number +1 (555) 010-9999",
        *(f"patient record MRN-{n:05d}" for n in range(12)),
        *(f"api key = {sha1(bytes([n])).hexdigest()}" for n in range(12)),
        "api key = Zq81-Kk27",
        f"commit hash {sha1(b'').hexdigest()}",
    ]
    texts = [
        " ".join(["🙂", *generate_words(rng, 4), sentence, *generate_words(rng, 4)])
        for sentence in sentences
    ]
    duplicates = ["ring us on +1 (555) 010-7777"] * 30 + ["ring us on 123456"]
    return with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts + duplicates), *edge_case_rows()])
    )


def get_unproven_values(pii_df):
    spans = [(row.text, span) for row in pii_df.collect() for span in row.pii_spans]
    return {
        text[span.start : span.end]: span.kind
        for text, span in spans
        if not span.proven
    }


def test_bootstrapping_iteratively_discovers_identifiers_from_trusted_contexts(
    spark, docs
):
    seeds_df = spark.createDataFrame(
        [(f"MRN-{n:05d}", "record") for n in range(11)], "value string, kind string"
    )
    assert get_unproven_values(detect_pii(docs, seeds_df)) == {
        **{f"555-{n:04d}": "phone" for n in range(15)},
        "77-88-99": "phone",
        **{f"MRN-{n:05d}": "record" for n in range(12)},
        **{sha1(bytes([n])).hexdigest(): "secret" for n in range(12)},
        "Zq81-Kk27": "secret",
    }
    single_step_df = detect_pii(docs, bootstrap=BootstrapConfig(steps=1))
    assert "77-88-99" not in get_unproven_values(single_step_df)
    assert collect_multiset(
        single_step_df, "doc_id", "text", "spans"
    ) == collect_multiset(docs, "doc_id", "text", "spans")


def test_redaction_merges_overlapping_spans(spark):
    docs = create_documents_df(
        spark, enumerate(["🙂 1.2.3.4@example.com, 10.0.0.1!", "clean", None])
    )
    redacted_df = detect_pii(docs).select(redacted_text().alias("text"))
    assert collect_multiset(redacted_df, "text") == Counter(
        [("🙂 [email], [ip]!",), ("clean",), ("",)]
    )


def test_empty_input(spark):
    assert detect_pii(create_documents_df(spark, [])).collect() == []


def test_query_reports_all_rule_matches_and_no_spans_in_clean_texts(
    spark, sample_folder
):
    docs = queries.read_table(spark, sample_folder, "documents")
    rows = (
        queries.document_pii(spark, sample_folder)
        .join(docs, "doc_id", "right")
        .collect()
    )
    for row in rows:
        spans = find_reference_spans(row.text)
        expected = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert Counter({kind: row[f"n_{kind}"] for kind in REFERENCE_RULES}) == Counter(
            s[2] for s in spans
        )
        assert re.search("[0-9]{3}|@|[0-9a-f]{32}", row.text) or row.spans == ",".join(
            expected
        )


def redact_texts(spark, rows):
    schema = (
        "text string, pii_spans array<struct<start: long, end: long, kind: string>>"
    )
    redacted_df = spark.createDataFrame(rows, schema).select(redacted_text())
    return [text for (text,) in redacted_df.collect()]


def test_redacts_nested_overlapping_and_adjacent_spans(spark):
    rng = Random(1)

    def random_row():
        text = "".join(rng.choices("ab \n%é🙂\ufeff", k=20))
        bounds = (sorted(rng.sample(range(21), 2)) for _ in range(rng.randrange(5)))
        spans = [
            (start, end, f"kind{index}") for index, (start, end) in enumerate(bounds)
        ]
        return text, sorted(spans, key=lambda span: span[0])

    def expected_text(text, spans):
        redacted, cursor = "", 0
        for start, end, kind in spans:
            redacted += f"{text[cursor:start]}[{kind}]" if start >= cursor else ""
            cursor = max(cursor, end)
        return redacted + text[cursor:]

    rows = [*(random_row() for _ in range(500)), ("", []), (None, [])]
    assert redact_texts(spark, rows) == [
        expected_text(text or "", spans) for text, spans in rows
    ]


def test_redacts_long_text_with_many_spans(spark):
    # Synthetic log with an IP address on every line.
    line, n_lines = "é from 10.0.0.1\n", 100_000
    spans = [(n * len(line) + 7, n * len(line) + 15, "ip") for n in range(n_lines)]
    assert redact_texts(spark, [(line * n_lines, spans)]) == ["é from [ip]\n" * n_lines]
