import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creditloom.frames import create_local_df
from creditloom.llm import near_duplicates
from creditloom.llm.components import connected_components
from creditloom.llm.minhash import MinHashConfig
from creditloom.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from creditloom.llm.queries import near_duplicate_groups
from tests.llm.support import (
    documents,
    random_text,
    collect_row_counts,
    load_sample_texts,
    with_conflicting_columns,
    words,
)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_duplicates(texts: dict[int, str], shingle_size: int) -> Counter:
    def build_shingles(text: str) -> set:
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return Counter(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def apply_random_edits(original: list[str], n_edits: int, seed: int) -> str:
    edited = list(original)
    for pos, word in zip(
        random.Random(seed).sample(range(len(edited)), n_edits), words(seed, n_edits)
    ):
        edited[pos] = word
    return " ".join(edited)


def test_signatures_within_max_distance_always_share_an_index_key():
    config = MinHashConfig()
    rng = np.random.default_rng(0)
    assert (config.chunk_symbols, config.max_distance) == (6, 63)

    def count_shared_keys(errors_per_chunk: list[int]) -> int:
        signature = rng.integers(0, 256, 192, np.uint8)
        errors = np.concatenate(
            [rng.permutation(6) < count for count in errors_per_chunk]
        )
        left_keys, right_keys = config.index_keys(
            pa.array([signature.tobytes(), (signature ^ errors).tobytes()])
        )
        return len(set(left_keys.as_py()) & set(right_keys.as_py()))

    assert all(
        count_shared_keys(rng.permutation([1] + [2] * 31)) == 1 for _ in range(100)
    )
    assert count_shared_keys([2] * 32) == 0


def test_signature_distance_is_binomial_at_the_threshold():
    config = MinHashConfig(shingle_words=1)
    distances = []
    for seed in range(400):
        word_pool = words(seed, 100)
        shingles = config.shingle_sets(
            pa.array([" ".join(word_pool[:90]), " ".join(word_pool[10:])])
        )
        distances.append(np.count_nonzero(np.subtract(*config.signatures(shingles))))
    assert np.mean(distances) == pytest.approx(38.25, abs=1)
    assert np.std(distances) == pytest.approx(5.5, abs=0.7)


def test_connected_components_of_long_chain_and_star_graph(spark, many_partitions):
    chain = random.Random(4).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (7000, 7000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, [*edges, (1, None)], "a bigint, b bigint")
    )
    assert collect_row_counts(actual) == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("block_documents", [512, 6])
def test_skewed_groups_match_brute_force_regardless_of_block_size(
    spark, block_documents
):
    template = words(1, 120)
    chain_words = words(2, 400)
    word_pool = words(3, 14)
    texts = [apply_random_edits(template, 1 + i % 6, 100 + i) for i in range(90)]
    texts += [
        apply_random_edits(text.split(), 1, 300 + i)
        for i, text in enumerate(texts[::5])
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [random_text(4, 50)] * 60 + [
        random_text(4, 50).upper(),
        *(random_text(i, 40) for i in range(10, 40)),
    ]
    texts += [
        " ".join(word_pool),
        " ".join(word_pool[:12]),
        " ".join(word_pool[3:]),
        "É b",
        "é b",
        "é\tB",
        "b é",
    ]
    random.Random(5).shuffle(texts)
    actual = find_duplicate_groups(
        documents(spark, texts), block_documents=block_documents
    )
    assert collect_row_counts(actual) == brute_force_near_duplicates(
        dict(enumerate(texts)), 5
    )


def test_pages_that_only_share_a_template_are_not_paired_across_blocks(
    spark, monkeypatch
):
    texts = [f"{random_text(1, 100)} {random_text(100 + i, 14)}" for i in range(300)]
    tile_row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    actual = find_duplicate_groups(documents(spark, texts), block_documents=10)
    assert collect_row_counts(actual) == brute_force_near_duplicates(
        dict(enumerate(texts)), 5
    )
    assert tile_row_counts[1] == 0


def test_handles_edge_case_rows(spark, many_partitions):
    long_text = random_text(6, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "a b",
        "a b",
        "a b",
        "c",
        long_text,
        long_text + " more",
    ]
    ids = [0, 1, 2, 3, 4, 4, None, 5, 5, 8, 7]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    expected = [(i, 0, i, True) for i in range(4)] + [
        (4, 1, 4, True),
        (5, 1, 4, False),
    ] * 2
    expected += [(None, 1, None, True), (7, 149_997, 7, True), (8, 149_996, 7, False)]
    assert collect_row_counts(find_duplicate_groups(docs)) == Counter(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes and collect_row_counts(
        deduplicated
    ) <= collect_row_counts(docs)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [0, 1, 2, 3, 4, None, 7]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    expected = brute_force_near_duplicates(load_sample_texts(small_dir), 4)
    assert collect_row_counts(near_duplicate_groups(spark, small_dir)) == expected
