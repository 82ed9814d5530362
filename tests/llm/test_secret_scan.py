"""Tests for secret scanning. All credentials are synthetic."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.frames import stored
from creditloom.llm.queries import leaked_secrets
from creditloom.llm.secret_scan import (
    GENERIC_RULES,
    RULES,
    SecretRule,
    candidates,
    find_secrets,
    build_trigram_index,
)
from creditloom.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.support import (
    digest,
    documents,
    collect_row_counts,
    load_sample_texts,
    with_conflicting_columns,
)

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def reference_secret_spans(text: str) -> list[tuple[int, int, str]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_builds_trigram_queries_for_simple_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    or_query = AnyOf(frozenset({"abc", "abd"}))
    assert build_trigram_query("ab[cd].*xyz") == AllOf(frozenset({or_query, "xyz"}))
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|x", "(abc)*", r"\p{L}abc", "[a[b]]cd", "[a&&b]cd"]
)
def test_patterns_without_required_trigram_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", "é", "(?!c)"]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, children, children),
        st.builds(
            "(?:{}){}".format,
            children,
            st.sampled_from([*"?*+", "{2}", "{4}", "{1,2}"]),
        ),
    ),
    max_leaves=8,
)
RANDOM_TEXT = "".join(
    random.Random(0).choices(["a", "B", "b", "c", "abc", "cab", "é", "\n"], k=400)
)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    query = build_trigram_query(pattern)
    for start in range(0, len(RANDOM_TEXT), 5):
        assert all(
            matches_query(query, match[0])
            for match in re.finditer(pattern, RANDOM_TEXT[start : start + 12])
        )


def test_index_prunes_documents_missing_a_required_trigram(spark):
    docs = documents(spark, ["AKIA", "kia and aki", "akin", "a Token", "tok ken", None])
    queries = [build_trigram_query("AKIA"), build_trigram_query("(?i)token|secret")]
    actual = dict(candidates(build_trigram_index(docs), queries).collect())
    assert actual == {0: [True, False], 1: [True, False], 3: [False, True]}


def test_findings_match_full_scan_with_and_without_prebuilt_index(
    spark, many_partitions
):
    fragments = [*":= '\"é😀\nz", "0123abcd", "X" * 7]
    fragments += ["Token", "api_key", "APIKEY", "secret", "AKIA"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    texts.append("token:secret: abcdefghijklmnop")
    expected = Counter(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_secret_spans(text)
    )
    assert {kind for *_, kind in expected} == {"assign", "access", "hex"}
    docs = documents(spark, texts)
    assert collect_row_counts(find_secrets(docs, GENERIC_RULES)) == expected
    index = stored(build_trigram_index(docs), "index")
    assert collect_row_counts(find_secrets(docs, GENERIC_RULES, index)) == expected


def test_detects_all_published_secret_formats(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "payment_key": "sk_live_" + "X" * 20,
        "web_token": ".".join(["eyJXXXXXXXX"] * 3),
    }
    actual = find_secrets(documents(spark, [f"é {text} " for text in samples.values()]))
    expected = [
        (doc_id, 2, 2 + len(text), kind)
        for doc_id, (kind, text) in enumerate(samples.items())
    ]
    assert collect_row_counts(actual) == Counter(expected)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        ACCESS_KEY,
        ACCESS_KEY,
        ACCESS_KEY,
        "f" * 10**6 + " " + ACCESS_KEY,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 2, None, 5]), "holds"
    )
    expected = [(doc_id, 0, 20, "access") for doc_id in (2, 2, None)]
    expected += [(5, 0, 10**6, "hex"), (5, 10**6 + 1, 10**6 + 21, "access")]
    assert collect_row_counts(find_secrets(docs)) == Counter(expected)
    assert find_secrets(documents(spark, [])).count() == 0
    assert find_secrets(docs, [SecretRule("absent", "nowhere")]).count() == 0


def test_report_matches_reference_on_sample_data(spark, small_dir):
    texts = load_sample_texts(small_dir)
    report = leaked_secrets(spark, small_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        spans = reference_secret_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            digest(serialized_spans),
        )
        assert row[1:4] == tuple(
            map(serialized_spans.count, ["assign", "access", "hex"])
        )
