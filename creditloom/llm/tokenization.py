"""Tokenise a corpus with byte-level BPE, parallelising long documents across tasks.

Texts are split into overlapping chunks that are pre-tokenised independently. A chunk that starts
mid-word has incorrect boundaries at first, but is aligned from the first boundary it shares with
the previous chunk. Chunks are stitched at these shared boundaries and then encoded, which yields
the same token ids as sequential encoding. A text that fits in one chunk needs no stitching and is
encoded without a shuffle.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.batches import sliced_udf
from creditloom.llm.byte_pairs import Vocabulary
from creditloom.llm.corpus import ID_COL, TEXT_COL, row_key, text_or_empty
from creditloom.llm.spans import evaluate_once, pages

# Large enough that most pre-tokens recur within a slice, amortising the cost of their BPE merges.
_SLICE_BYTES = 2 * 1024 * 1024
_TOKEN_IDS_TYPE = "array<int>"


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row and return its ``doc_id`` and ``token_ids``, without special tokens.

    ``round_trip`` adds a ``decoded`` column with the bytes decoded from the ids. This is equivalent
    to calling ``decode``, but avoids serialising most ids to Python a second time.

    Token ids are independent of ``chunk_chars`` and ``overlap_chars``. If two chunks share no
    boundary because one pre-token spans their overlap, the rest of the text is encoded as a single
    segment.

    Null and empty texts have no tokens. Duplicate rows and rows with a null id are preserved, and
    empty input yields empty output. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    valid_text = F.make_valid_utf8(TEXT_COL)
    token_ids = sliced_udf(vocabulary.encode, _TOKEN_IDS_TYPE, _SLICE_BYTES)(
        valid_text
    ).alias("token_ids")
    texts = docs.select(ID_COL, text_or_empty().alias(TEXT_COL))
    is_long = F.octet_length(TEXT_COL) > chunk_chars

    chunks = _split_into_chunks(texts.filter(is_long), chunk_chars, overlap_chars)
    segments = _stitch_chunks(chunks, vocabulary, chunk_chars, overlap_chars)
    encoded = segments.select("row", "copies", "no", token_ids).groupBy("row", "copies")
    reassembled = encoded.agg(
        F.flatten(_collect_ordered("token_ids")).alias("token_ids")
    )
    with_duplicates = reassembled.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    long_docs = with_duplicates.select(F.col("row")[ID_COL].alias(ID_COL), "token_ids")
    if not round_trip:
        return texts.filter(~is_long).select(ID_COL, token_ids).unionByName(long_docs)

    def encode_and_decode(batch: pa.Array) -> pa.Array:
        ids = vocabulary.encode(batch)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = sliced_udf(
        encode_and_decode,
        f"struct<token_ids: {_TOKEN_IDS_TYPE}, decoded: binary>",
        _SLICE_BYTES,
    )
    short_docs = (
        texts.filter(~is_long)
        .select(ID_COL, round_trip_udf(valid_text).alias("both"))
        .select(ID_COL, "both.*")
    )
    return short_docs.unionByName(
        long_docs.withColumn("decoded", decode(F.col("token_ids"), vocabulary))
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ``token_ids`` to raw bytes, which may end mid-character. Null yields empty bytes."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return F.arrow_udf(decode_batch, "binary")(token_ids)


def _collect_ordered(col_name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("no", col_name)))[col_name]


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each distinct row into numbered, overlapping chunks distributed across tasks.

    ``copies`` is the number of times the row occurs in the input.
    """

    def add_overlaps(parts: Column) -> Column:
        def extend_chunk(part: Column, idx: Column) -> Column:
            return F.concat_ws(
                "", part, F.left(F.get(parts, idx + 1), F.lit(overlap_chars))
            )

        return F.transform(parts, extend_chunk)

    exploded = F.posexplode(
        evaluate_once(pages(F.col(TEXT_COL), chunk_chars), add_overlaps)
    ).alias("no", TEXT_COL)
    chunks = texts.select(row_key().alias("row"), TEXT_COL).select("row", exploded)
    return chunks.groupBy("row", "no", TEXT_COL).agg(F.count("*").alias("copies"))


def _stitch_chunks(
    chunks: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Stitch chunks into numbered segments between shared boundaries, distributed across tasks."""
    pattern = vocabulary.pattern

    def find_boundaries(chunk: str) -> list[int]:
        # The last two pre-tokens can depend on later text, as can whitespace before any split.
        end_offsets = accumulate(map(len, pattern.findall(chunk)[:-2]))
        overlap_offsets = (
            end for end in end_offsets if end <= overlap_chars or end > chunk_chars
        )
        return [end for end in overlap_offsets if not chunk[end - 1].isspace()]

    def find_batch_boundaries(texts: pa.Array) -> pa.Array:
        return pa.array(map(find_boundaries, texts.to_pylist()), pa.list_(pa.int32()))

    doc_window = Window.partitionBy("row").orderBy("no")
    prev_boundaries = F.transform("earlier_seams", lambda end: end - chunk_chars)
    shared_boundary = F.array_min(F.array_intersect("seams", prev_boundaries))
    # A shared boundary is only reliable if the previous chunk was itself aligned.
    is_aligned = F.bool_and(F.col("seam").isNotNull()).over(doc_window)
    start = F.coalesce("seam", F.lit(0))
    end = chunk_chars + F.coalesce(F.lead("seam").over(doc_window), F.lit(0))
    segment_id = F.max(F.when(F.col("seam").isNotNull(), F.col("no"))).over(doc_window)
    return (
        chunks.withColumn(
            "seams", sliced_udf(find_batch_boundaries, "array<int>")(TEXT_COL)
        )
        .withColumn("earlier_seams", F.lag("seams").over(doc_window))
        .withColumn("seam", F.when(F.col("no") == 0, 0).otherwise(shared_boundary))
        .withColumn("seam", F.when(is_aligned, F.col("seam")))
        .withColumns(
            {
                TEXT_COL: F.substring(TEXT_COL, start + 1, end - start),
                "segment": segment_id,
            }
        )
        .repartition("row", "segment")
        .groupBy("row", "segment", "copies")
        .agg(F.array_join(_collect_ordered(TEXT_COL), "").alias(TEXT_COL))
        .withColumnRenamed("segment", "no")
    )
