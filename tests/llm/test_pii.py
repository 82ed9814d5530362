"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.llm.pii import BootstrapConfig, find_pii, format_spans, redact_pii
from creditloom.llm.queries import personal_data
from tests.llm.support import (
    digest,
    documents,
    collect_row_counts,
    load_sample_texts,
    with_conflicting_columns,
)

CARD_NUMBER = "4111111111111111"


def reference_pii_spans(text: str) -> list[tuple[int, int, str]]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", "[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (*match.span(), kind)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def learnt(spark, texts, **options) -> set[tuple[str, str]]:
    rows = find_pii(documents(spark, texts), **options).collect()
    return {
        (row.text[span.start : span.end], span.kind)
        for row in rows
        for span in row.context_spans
    }


def test_format_spans_match_reference_regexes_on_random_text(spark):
    fragments = [
        *"@.-+ _(\né😀a07",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "0001",
        CARD_NUMBER,
        "+1 (202) 555",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = (
        documents(spark, texts).select("text", format_spans(F.col("text"))).collect()
    )
    assert {span.kind for _, spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for text, spans in actual:
        assert list(map(tuple, spans)) == reference_pii_spans(text), text


def test_each_bootstrap_round_finds_new_identifiers_from_contexts(spark):
    texts = [f"Please call us on +1 202 555 01{i:02d} today" for i in range(90)]
    texts += [
        f"or call us on 555-02{i:02d} now, else fax 555-02{i:02d}" for i in range(9)
    ]
    texts += ["or else fax 555-0399", "Order 12345678 was shipped", "Nothing to see"]
    expected_first_round = {(f"555-02{i:02d}", "phone") for i in range(9)}
    assert (
        learnt(spark, texts, settings=BootstrapConfig(rounds=1)) == expected_first_round
    )
    assert learnt(spark, texts) == expected_first_round | {("555-0399", "phone")}


def test_learns_seeded_kind_but_ignores_ambiguous_contexts_duplicates_and_common_numbers(
    spark,
):
    seeds = [(f"E-1000{i}", "staff") for i in range(9)]
    texts = [f"badge {value}" for value, _ in seeds] + ["badge E-77777", "badge 100000"]
    texts += [f"{letter}x 100000" for letter in "abcdefghijklmn"]
    texts += [f"see 10.0.0.{i} or see +1 202 555 010{i}" for i in range(9)] + [
        "see 99999999"
    ]
    texts += ["host 10.1.1.1"] * 50 + ["host 88888888"]
    seeds_df = create_local_df(
        spark, [*seeds, (None, "staff")], "value string, kind string"
    )
    assert learnt(spark, texts, seeds=seeds_df) == {*seeds, ("E-77777", "staff")}


def test_learns_contexts_from_format_matches_below_min_digits(spark):
    texts = [f"resolver {i}.{i}.{i}.{i}" for i in range(1, 10)]
    texts += ["resolver 10-20-30-40", "resolver 53"]
    assert learnt(spark, texts) == {("10-20-30-40", "ip")}
    relaxed_config = BootstrapConfig(rounds=1, min_digits=1)
    assert learnt(spark, texts, settings=relaxed_config) == {
        ("10-20-30-40", "ip"),
        ("53", "ip"),
    }


def test_redacts_seeds_of_any_shape_and_generalizes_to_same_shape_values(spark):
    seeds = [(f"E-12{i}", "staff") for i in range(9)]
    seeds += [
        ("Zoé Roe", "name"),
        ("Zoé", "name"),
        ("#7", "desk"),
        ("gw-1.2.3.4", "server"),
    ]
    cases = [(f"badge E-12{i}", "badge [STAFF]") for i in range(9)] + [
        ("badge F-456 of 1999", "badge [STAFF] of 1999"),
        ("part G-789, E-1234, #77 and Zoéa", "part G-789, E-1234, #77 and Zoéa"),
        ("saw E-123 2 times", "saw [STAFF] 2 times"),
        (
            "😀" * 1020 + " Zoé Roe at #7, Zoé",
            "😀" * 1020 + " [NAME] at [DESK], [NAME]",
        ),
        ("gw-1.2.3.4", "[SERVER]"),
        (None, None),
    ]
    input_texts, expected_texts = zip(*cases)
    seeds_df = create_local_df(
        spark, [*seeds, ("", "name")], "value string, kind string"
    )
    actual = (
        redact_pii(documents(spark, input_texts), seeds_df).sort("doc_id").collect()
    )
    assert tuple(row.text for row in actual) == expected_texts


def test_redaction_handles_edge_case_rows_and_preserves_schema(spark, many_partitions):
    cases = [
        (None, None),
        ("", ""),
        ("Version 2.0 of 1999", "Version 2.0 of 1999"),
        ("é😀 ann@mail.example, 10.0.0.1.", "é😀 [EMAIL], [IP]."),
        ("é😀 ann@mail.example, 10.0.0.1.", "é😀 [EMAIL], [IP]."),
        ("+1.22.33.144 5 overlaps", "[PHONE] overlaps"),
        (f"{CARD_NUMBER} 1.2.3.4", "[CARD] [IP]"),
        (
            "x" * 10**6 + " " + "1" * 10**6 + " a@b.c",
            "x" * 10**6 + " " + "1" * 10**6 + " [EMAIL]",
        ),
        ("😀 a@b.c " * 20_000, "😀 [EMAIL] " * 20_000),
    ]
    ids = [0, 1, 2, 3, 3, None, None, 7, 7]
    docs, expected = (
        with_conflicting_columns(documents(spark, texts, ids)) for texts in zip(*cases)
    )
    redacted = redact_pii(docs, length_column="n_chars")
    assert redacted.dtypes == docs.dtypes
    assert collect_row_counts(redacted) == collect_row_counts(expected)


def test_handles_null_text_and_empty_input(spark):
    row = find_pii(
        with_conflicting_columns(documents(spark, [None]), "format_spans")
    ).first()
    assert (row.format_spans, row.context_spans) == ([], [])
    assert find_pii(documents(spark, [])).count() == 0


def test_report_matches_reference_on_sample_data(spark, small_dir):
    texts = load_sample_texts(small_dir)
    report = personal_data(spark, small_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            digest(serialized_spans),
        )
        assert row[1:5] == tuple(
            map(serialized_spans.count, ["email", "ip", "card", "phone"])
        )
