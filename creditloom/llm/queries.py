"""Predefined report queries for the corpus operators, each taking ``(spark, data_dir)``.

Each query runs an operator over a full standard table and summarises long outputs as counts and
digests so that runs can be compared. ``*_SQL`` constants hold the equivalent DuckDB queries.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.llm.byte_pairs import Vocabulary
from creditloom.llm.corpus import ID_COL, TEXT_COL
from creditloom.llm.decontamination import is_contaminated, with_overlap
from creditloom.llm.minhash import MinHashConfig
from creditloom.llm.near_duplicates import find_duplicate_groups
from creditloom.llm.pii import PII_FORMATS, find_pii
from creditloom.llm.quality import fit_quality_model, with_quality
from creditloom.llm.repeated_passages import remove_duplicate_passages
from creditloom.llm.secret_scan import GENERIC_RULES, RULES, find_secrets
from creditloom.llm.sharding import plan_shards
from creditloom.llm.tokenization import encode_documents
from creditloom.llm.url_filter import apply_url_rules
from creditloom.llm.vector_search import quantise, top_k
from creditloom.sources.tables import load

# Crawl policy as (verdict, host, path) tuples.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def build_training_labels(labels: DataFrame) -> DataFrame:
    """Flag each labelled document as ``is_good`` if it is high quality and not toxic."""
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return labels.select(ID_COL, is_good.alias("is_good"))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,256 byte-level BPE ranks from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return Vocabulary.from_rank_file(vocab_dir / "byte_bpe_50k.tiktoken")


def _serialise_spans(
    spans: Column, kinds: Sequence[str], by_kind_first: bool
) -> Column:
    """Serialise spans as comma-separated ``kind:start:end``, sorted by start and ``kinds`` order."""

    def to_sort_struct(span: Column) -> Column:
        sort_keys = [span["start"], F.array_position(F.lit(list(kinds)), span["kind"])]
        entry = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(reversed(sort_keys) if by_kind_first else sort_keys), entry.alias("entry")
        )

    return F.array_join(F.sort_array(F.transform(spans, to_sort_struct))["entry"], ",")


def _filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _count_by_kind(spans: Column, kinds: Sequence[str]) -> list[Column]:
    return [
        F.size(_filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of format-matched PII, plus all its PII spans."""
    format_spans = F.col("format_spans")
    kinds = list(PII_FORMATS)
    return find_pii(load(spark, data_dir, "documents")).select(
        ID_COL,
        *_count_by_kind(format_spans, kinds),
        F.sha2(_serialise_spans(format_spans, kinds, by_kind_first=True), 256).alias(
            "base_sha256"
        ),
        _serialise_spans(
            F.concat(format_spans, "context_spans"), kinds, by_kind_first=True
        ).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by quantised inner product."""
    embedding = quantise(F.col("embedding"), 256).alias("embedding")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", embedding)
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS embedding
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.embedding, v.embedding) AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank
    FROM scores
)
SELECT query_id, rank::INT AS rank, vec_id, score::BIGINT AS score FROM ranked WHERE rank <= 5
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality scores and whether it passes the quality threshold."""
    docs = load(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, build_training_labels(load(spark, data_dir, "labels"))
    )
    return with_quality(docs, model).select(
        ID_COL,
        F.col("quality.score").alias("score"),
        (F.col("quality.score") >= 0.5).alias("kept"),
        F.col("quality.content").alias("content_score"),
        F.col("quality.page").alias("page_score"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of generic secrets, plus all its secret spans."""
    docs = load(spark, data_dir, "documents")
    doc_secrets = find_secrets(docs).groupBy(ID_COL)
    doc_secrets = doc_secrets.agg(
        F.collect_set(F.struct("start", "end", "kind")).alias("found")
    )
    spans = F.coalesce("found", F.array())
    kinds = [rule.kind for rule in RULES]
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    serialised_generic = _serialise_spans(
        _filter_by_kind(spans, *generic_kinds), kinds, by_kind_first=False
    )
    all_docs = docs.select(ID_COL).join(doc_secrets, ID_COL, "left")
    return all_docs.select(
        ID_COL,
        *_count_by_kind(spans, generic_kinds),
        F.sha2(serialised_generic, 256).alias("base_sha256"),
        _serialise_spans(spans, kinds, by_kind_first=False).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the longest matching rule in ``URL_RULES`` to each page, allowing unmatched pages."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity of four-word shingles."""
    return find_duplicate_groups(
        load(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return with_overlap(docs.select(ID_COL, TEXT_COL), benchmark).select(
        ID_COL,
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("overlap")).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    docs = load(spark, data_dir, "documents")
    token_ids = F.col("token_ids")
    return encode_documents(docs, load_standard_vocabulary(), round_trip=True).select(
        ID_COL,
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal byte size, by language, source and length.

    Assignment depends on byte size rather than keys, so ``grown_shard`` (the predicted shard after
    adding one more) is always null.
    """
    plan = plan_shards(
        load(spark, data_dir, "documents"), ["lang", "source", "n_chars"], shards=8
    )
    return plan.select(
        ID_COL,
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report the removed spans.

    Duplicate lines and paragraphs are removed regardless of length. A passage embedded in a line
    may share its first and last clause with the surrounding text, so a threshold of 30 duplicated
    words in whole clauses is used to catch passages of about 50 words or more.
    """
    docs = load(spark, data_dir, "documents").select(ID_COL, TEXT_COL)
    num_removed_words = F.aggregate(
        "removed.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    deduplicated = remove_duplicate_passages(
        docs, "clause", min_words=30, whole_lines=True
    )
    return deduplicated.withColumn("n_removed_words", num_removed_words)
