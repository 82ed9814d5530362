import random
import re
from collections import Counter, defaultdict

import pytest

from creditloom.frames import create_local_df
from creditloom.llm import decontamination
from creditloom.llm.decontamination import drop_contaminated, with_overlap
from creditloom.llm.queries import benchmark_overlap
from tests.llm.support import (
    digest,
    documents,
    random_text,
    collect_row_counts,
    load_sample_texts,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(
    texts: dict[int, str], items: dict[int, str], window: int
) -> dict[int, tuple]:
    def tokenize(text: str) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, item in zip(items, map(tokenize, items.values())):
        for start in range(max(len(item) - window + 1, 1) if item else 0):
            ngram_index[item[start : start + window]].add(str(item_id))
    lengths, overlaps = set(map(len, ngram_index)), {}
    for doc_id, tokens in zip(texts, map(tokenize, texts.values())):
        spans = [(pos, pos + n) for n in lengths for pos in range(len(tokens) - n + 1)]
        matches = [
            (start, end) for start, end in spans if tokens[start:end] in ngram_index
        ]
        item_ids = {
            item for start, end in matches for item in ngram_index[tokens[start:end]]
        }
        matched_positions = {pos for span in matches for pos in range(*span)}
        overlaps[doc_id] = len(tokens), len(matched_positions), sorted(item_ids)
    return overlaps


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the number of passages in each automaton built during a test."""
    sizes = []
    original_indexed = decontamination._indexed

    def indexed_spy(passages, window):
        sizes.append(len(passages))
        return original_indexed(passages, window)

    monkeypatch.setattr(decontamination, "_indexed", indexed_spy)
    return sizes


@pytest.mark.parametrize(("max_bytes", "is_dealt"), [(10**6, False), (5000, True)])
def test_overlap_matches_brute_force_with_single_or_multiple_automata(
    spark, passes, max_bytes, is_dealt
):
    rng = random.Random(6)

    def make_fuzz_text(length: int) -> str:
        return "".join(
            rng.choices(["a ", "A,", "b\n", "é ", "É ", "1", "_", "😀 "], k=length)
        )

    texts = {i: make_fuzz_text(rng.randint(0, 60)) for i in range(400)}
    items = {i: make_fuzz_text(rng.randint(0, 14)) for i in range(14)}
    docs = documents(spark, list(texts.values()))
    benchmark = create_local_df(spark, items.items(), ITEMS_SCHEMA)
    actual = with_overlap(docs, benchmark, window=4, max_bytes=max_bytes).collect()
    assert {row.doc_id: row.overlap[:3] for row in actual} == brute_force_overlaps(
        texts, items, 4
    )
    assert (len(passes) > 1) == is_dealt


@pytest.mark.parametrize("window", [1, 2, 5, 8, 13])
def test_overlap_matches_brute_force_for_excerpts_of_long_item(spark, window):
    item = words(4, 1100)
    items = {1: " ".join(item), 2: " ".join(item[3:10]), 3: " ".join(item[20:33])}
    starts = [*range(40), *range(1005, 1100)]
    excerpts = [
        item[start : start + window + delta] for start in starts for delta in (-1, 0, 1)
    ]
    excerpts += [["before", *excerpt, "after"] for excerpt in excerpts]
    texts = dict(enumerate(map(" ".join, excerpts)))
    docs = documents(spark, list(texts.values()))
    actual = with_overlap(
        docs, create_local_df(spark, items.items(), ITEMS_SCHEMA), window=window
    ).collect()
    assert {row.doc_id: row.overlap[:3] for row in actual} == brute_force_overlaps(
        texts, items, window
    )


def test_hot_ngram_is_split_across_automata_and_reports_all_items(spark, passes):
    template = random_text(5, 13)
    benchmark = create_local_df(
        spark, [(i, template) for i in range(6000)], ITEMS_SCHEMA
    )
    docs = documents(spark, [f"{template} " * 20_000])
    overlap = with_overlap(docs, benchmark, max_bytes=12 * 10**6).first().overlap
    assert overlap[:3] == (260_000, 260_000, sorted(map(str, range(6000))))
    assert sum(passes) == 6000 and max(passes) < 2500


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [("q1", "What is the capital of Perú?", "It is Lima")]
    benchmark = create_local_df(
        spark, items, "item_id string, question string, answer string"
    )
    text = (
        "😀 Quiz: WHAT is... the\ncapital of Perú?! Well, it  is Lima. It is Limassol."
    )
    actual = with_overlap(documents(spark, [text]), benchmark, ["question", "answer"])
    overlap = actual.first().overlap
    passages = [text[span.start : span.end] for span in overlap.spans]
    assert passages == ["WHAT is... the\ncapital of Perú", "it  is Lima"]
    assert overlap[:3] == (15, 9, ["q1"])


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    item = random_text(1, 13)
    items = [(1, item), (1, item), (2, None), (3, "?!"), (None, "nameless item")]
    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    clean = [
        None,
        "",
        f"{item} {random_text(2, 248)}",
        f"{random_text(3, 200_000)} {item}",
        "x",
        "x",
    ]
    contaminated = [f"{item} {random_text(2, 247)}", "nameless item", item]
    docs = documents(spark, clean + contaminated, [0, 1, 2, 3, None, None, 6, 7, None])
    docs = with_conflicting_columns(docs, "overlap")
    assert collect_row_counts(drop_contaminated(docs, benchmark)) == collect_row_counts(
        docs.limit(len(clean))
    )
    actual = {
        row.doc_id: row.overlap[:3] for row in with_overlap(docs, benchmark).collect()
    }
    assert [actual[0], actual[3], actual[7]] == [
        (0, 0, []),
        (200_013, 13, ["1"]),
        (2, 2, []),
    ]
    assert collect_row_counts(
        drop_contaminated(docs, benchmark.limit(0))
    ) == collect_row_counts(docs)
    assert drop_contaminated(documents(spark, []), benchmark).count() == 0


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    reference = brute_force_overlaps(
        load_sample_texts(small_dir), load_sample_texts(small_dir, "benchmark"), 13
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            digest(",".join(ids)),
            20 * n_matched >= n_words > 0,
        )
        for doc_id, (n_words, n_matched, ids) in reference.items()
    )
    assert any(row[-1] for row in expected)
    assert collect_row_counts(benchmark_overlap(spark, small_dir)) == expected
