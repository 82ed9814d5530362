import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditloom.llm.queries import passages_removed
from creditloom.llm.repeated_passages import remove_duplicate_passages
from tests.llm.support import (
    documents,
    random_text,
    collect_row_counts,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.test_scaling import count_scans, collect_scan_and_shuffle_metrics

UNIT_BOUNDARY_PATTERNS = {
    "paragraph": r"\S\s*\n\s*\n\s*",
    "line": r"\S\s*\n\s*",
    "sentence": r"[.!?]\s+|\S\s*\n\s*",
    "clause": r"[.!?,;:]\s+|\S\s*\n\s*",
}


def brute_force_deduplicate(
    texts: dict[int, str], unit: str, min_words: int
) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        boundaries = sorted(
            {
                0,
                len(text),
                *(
                    match.end()
                    for match in re.finditer(UNIT_BOUNDARY_PATTERNS[unit], text)
                ),
            }
        )
        spans = []
        for start, end in zip(boundaries, boundaries[1:]):
            normalized = tuple(text[start:end].lower().split())
            if normalized in seen:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
                )
            seen.add(normalized)
        spans = [
            (start, end)
            for start, end in spans
            if len(text[start:end].split()) >= min_words
        ]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        result[doc_id] = text, spans
    return result


def expand_to_whole_lines(
    texts: dict[int, str], passages: dict[int, tuple]
) -> dict[int, tuple]:
    first_seen, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        removed_positions = {
            pos for span in passages[doc_id][1] for pos in range(*span)
        }
        for unit in ("line", "paragraph"):
            ends = (
                match.end() for match in re.finditer(UNIT_BOUNDARY_PATTERNS[unit], text)
            )
            boundaries = sorted({0, len(text), *ends})
            for start, end in zip(boundaries, boundaries[1:]):
                normalized = tuple(text[start:end].lower().split())
                if normalized and first_seen.setdefault(
                    normalized, (doc_id, start)
                ) != (doc_id, start):
                    removed_positions.update(range(start, end))
        span_bounds = sorted(removed_positions ^ {pos + 1 for pos in removed_positions})
        remaining_text = "".join(
            char for pos, char in enumerate(text) if pos not in removed_positions
        )
        result[doc_id] = remaining_text, list(zip(span_bounds[::2], span_bounds[1::2]))
    return result


def collect_results(df) -> dict[int, tuple]:
    return {
        row.doc_id: (row.text, [span[:2] for span in row.removed])
        for row in df.collect()
    }


@pytest.mark.parametrize(
    ("unit", "min_words"), [("line", 1), ("paragraph", 1), ("sentence", 3)]
)
def test_deduplication_matches_brute_force(spark, many_partitions, unit, min_words):
    rng = random.Random(8)
    fragments = [
        "a",
        "A",
        "é",
        "É",
        "😀",
        " ",
        "  ",
        "\t",
        ".",
        "! ",
        "\n",
        "\r\n",
        "\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(600)]
    texts += ["Hot line here\n\nown " + random_text(i, 3) for i in range(300)]
    actual = remove_duplicate_passages(documents(spark, texts), unit, min_words)
    assert collect_results(actual) == brute_force_deduplicate(
        dict(enumerate(texts)), unit, min_words
    )


def test_removes_inline_passage_and_keeps_top_ranked_copy(spark):
    passage = "".join(f"{random_text(i, 11)}. " for i in range(5))
    texts = [f"Yes. Own {i} start. {passage}Own {i} end." for i in range(3)]
    rank = F.when(F.col("doc_id") > 0, -F.col("doc_id"))
    actual = (
        remove_duplicate_passages(documents(spark, texts), "sentence", 30, rank)
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        *(text.replace(passage, "") for text in texts[:2]),
        texts[2],
    ]
    assert actual[0].removed == [(18, 18 + len(passage), 55, 2)]


def test_whole_lines_mode_matches_brute_force_and_counts_each_word_once(
    spark, many_partitions
):
    rng = random.Random(3)
    fragments = ["a", "A", "é", "😀", " ", "\t", ", ", ". ", "\n", "\r\n", "\n\n"]
    texts = {
        i: "".join(rng.choices(fragments, k=rng.randint(0, 40))) for i in range(600)
    }
    docs = documents(spark, list(texts.values()))
    actual = remove_duplicate_passages(docs.union(docs), "clause", 5, whole_lines=True)
    assert collect_results(actual) == expand_to_whole_lines(
        texts, brute_force_deduplicate(texts, "clause", 5)
    )
    for row in actual.collect():
        n_removed_words = len(texts[row.doc_id].split()) - len(row.text.split())
        assert sum(span.words for span in row.removed) == n_removed_words


def test_report_deduplicates_short_footer_and_preserves_short_phrases(spark, tmp_path):
    footer = "All rights reserved, see the terms."
    bodies = [f"{random_text(i, 12)}\n\n" for i in range(40)]
    unchanged = [
        f"All rights reserved, {random_text(50, 5)}",
        "see the terms.",
        random_text(51, 40),
        "",
        None,
    ]
    texts = [body + footer for body in bodies] + [
        footer.replace(" ", "\n", 1),
        *unchanged,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = passages_removed(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row.text for row in actual] == [texts[0], *bodies[1:], "", *unchanged]
    assert [row.n_removed_words for row in actual] == [0] + [6] * 40 + [0] * 5
    assert {span.kept_in for row in actual for span in row.removed} == {0}


def test_handles_edge_case_rows(spark):
    long_text = "".join(f"😀 {i}\nsame\n" for i in range(30_000))
    deduplicated_text = "😀 0\nsame\n" + "".join(f"😀 {i}\n" for i in range(1, 30_000))
    cases = [
        (0, None, None),
        (1, "", ""),
        (2, " \n", " \n"),
        (3, " \n", " \n"),
        (None, "a", ""),
    ]
    cases += [(5, "a\nb\na", "a\nb\n")] * 2 + [
        (6, long_text, deduplicated_text),
        (7, "x." * 10**6, "x." * 10**6),
    ]
    ids, input_texts, expected_texts = zip(*cases)
    docs = with_conflicting_columns(documents(spark, input_texts, ids))
    actual = remove_duplicate_passages(docs, "sentence")
    assert actual.columns == [*docs.columns, "removed"]
    assert collect_row_counts(actual.select("doc_id", "text")) == Counter(
        zip(ids, expected_texts)
    )
    assert remove_duplicate_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("unit", ["paragraph", "line", "sentence"])
def test_whole_lines_mode_matches_brute_force_regardless_of_unit(spark, unit):
    rng = random.Random(5)
    fragments = [
        "a",
        "İ",
        "aΣ",
        "aς",
        " ",
        "\t",
        "\f",
        ".",
        ". ",
        "\n",
        "\r\n",
        "\n \n",
    ]
    texts = {
        i: "".join(rng.choices(fragments, k=rng.randint(0, 20))) for i in range(600)
    }
    actual = remove_duplicate_passages(
        documents(spark, list(texts.values())), unit, 4, whole_lines=True
    )
    assert collect_results(actual) == expand_to_whole_lines(
        texts, brute_force_deduplicate(texts, unit, 4)
    )


def test_whole_lines_mode_handles_edge_case_rows(spark):
    long_text = "".join(f"{i}, 😀\nsame\n\n" for i in range(30_000))
    deduplicated_text = "0, 😀\nsame\n\n" + "".join(
        f"{i}, 😀\n" for i in range(1, 30_000)
    )
    cases = [
        (0, None, None),
        (1, "", ""),
        (2, " \n", " \n"),
        (3, " \n", " \n"),
        (6, long_text, deduplicated_text),
    ]
    cases += [(4, "\n\na, b\nc\n\nd", "\n\na, b\nc\n\nd"), (None, "A, b c", "")]
    cases += [(5, "a, e\nd", "a, e\n")] * 3 + [(5, "c\nf", "f"), (None, "g", "g")]
    ids, input_texts, expected_texts = zip(*cases)
    docs = with_conflicting_columns(
        documents(spark, input_texts, ids), "whole", "normal", "text_hash"
    )
    actual = remove_duplicate_passages(docs, "clause", 3, whole_lines=True)
    assert collect_row_counts(actual.select("doc_id", "text")) == Counter(
        zip(ids, expected_texts)
    )
    assert (
        remove_duplicate_passages(documents(spark, []), whole_lines=True).count() == 0
    )


def test_finds_clauses_lines_and_paragraphs_in_single_scan(spark, tmp_path):
    documents(spark, [f"{random_text(i, 3)}, b\nc\n\nd" for i in range(7)]).write.save(
        f"{tmp_path}/d"
    )
    docs = spark.read.parquet(f"{tmp_path}/d")
    metrics = collect_scan_and_shuffle_metrics(
        spark, lambda: remove_duplicate_passages(docs, "clause", whole_lines=True)
    )
    assert count_scans(metrics, 7) == 1


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    texts = load_sample_texts(small_dir)
    expected = expand_to_whole_lines(
        texts, brute_force_deduplicate(texts, "clause", 30)
    )
    assert collect_results(passages_removed(spark, small_dir)) == expected
