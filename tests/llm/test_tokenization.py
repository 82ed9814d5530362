import base64
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm import tokenization
from creditloom.llm.byte_pairs import SPLIT_PATTERN
from creditloom.llm.queries import load_standard_vocabulary, token_round_trip
from creditloom.llm.tokenization import decode, encode_documents
from tests.llm.support import (
    digest,
    documents,
    random_text,
    collect_row_counts,
    load_sample_texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t'sl!7é😀\u00a0\x1c\x85\x00中",
    "  ",
    "'ll",
    "'re",
    " the",
    "aaa",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def library_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1))
def test_vocabulary_matches_tiktoken_and_round_trips(vocabulary, library_ids, texts):
    token_ids = vocabulary.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(40, 20), (12, 12), (7, 3), (1, 1)]
)
def test_chunking_preserves_token_ids(
    spark, vocabulary, library_ids, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 90))) for _ in range(400)]
    texts += [f"{random_text(1, 30)} {'x' * 200}{' ' * 99}{random_text(2, 30)}"]
    actual = encode_documents(
        documents(spark, texts), vocabulary, chunk_chars, overlap_chars
    )
    assert dict(actual.collect()) == dict(enumerate(map(library_ids, texts)))


def test_long_text_is_encoded_in_bounded_segments(spark, vocabulary):
    text = random_text(3, 2000)
    chunks = tokenization._split_into_chunks(documents(spark, [text]), 1000, 64)
    segments = (
        tokenization._stitch_chunks(chunks, vocabulary, 1000, 64).sort("no").collect()
    )
    assert "".join(row.text for row in segments) == text
    assert max(len(row.text) for row in segments) <= 1064


def test_handles_edge_case_rows(spark, vocabulary, library_ids, many_partitions):
    long_text = random_text(4, 100_000)
    texts = [None, "", "a", "a", long_text, long_text, long_text + "!", "ab" * 30_000]
    ids = [0, 1, 2, 2, 3, 3, 3, None]
    encoded = encode_documents(
        with_conflicting_columns(documents(spark, texts, ids)), vocabulary
    )
    actual = encoded.withColumn(
        "bytes", decode(F.col("token_ids"), vocabulary)
    ).collect()
    assert Counter(
        (doc_id, tuple(tokens), bytes(raw)) for doc_id, tokens, raw in actual
    ) == Counter(
        (doc_id, tuple(library_ids(text or "")), (text or "").encode())
        for doc_id, text in zip(ids, texts)
    )
    assert encode_documents(documents(spark, []), vocabulary).count() == 0


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(vocabulary, library_ids):
    partial_char_ids = library_ids("😀")[:1]
    assert vocabulary.decode(pa.array([partial_char_ids, None])).to_pylist() == [
        "😀".encode()[:3],
        b"",
    ]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[60_000]]))


def test_report_matches_tiktoken_on_sample_data(spark, small_dir, library_ids):
    expected = Counter(
        (
            doc_id,
            len(library_ids(text)),
            digest(" ".join(map(str, library_ids(text)))),
            digest(text),
        )
        for doc_id, text in load_sample_texts(small_dir).items()
    )
    assert collect_row_counts(token_round_trip(spark, small_dir)) == expected
