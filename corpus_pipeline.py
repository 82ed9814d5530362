"""From a raw corpus to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Every stage processes texts without truncation, accepts nulls in any
column, and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.llm.decontamination import drop_contaminated
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.pii import redact_pii
from creditloom.llm.quality import fit_quality_model, filter_by_quality
from creditloom.llm.queries import load_standard_vocabulary, build_training_labels
from creditloom.llm.tokenization import encode_documents
from creditloom.session import build_session
from creditloom.sources.tables import load, publish_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that the co-trained classifier flags as junk or abuse.

    If a class is missing from the labels for ``docs``, all documents with words are kept.
    Duplicate rows get the same result.
    """
    labels_df = build_training_labels(load(spark, sf_dir, "labels"))
    return filter_by_quality(docs, fit_quality_model(docs, labels_df))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Duplicate rows are kept once. Rows with no words or a null id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words in benchmark passages. Null texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null texts remain null.

    ``n_chars`` is updated for texts that change.
    """
    return redact_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null texts have no tokens."""
    encoded_df = encode_documents(docs, load_standard_vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the ``documents`` in ``sf_dir``, storing each result as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"after-{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to publish the token ids")
    arguments = parser.parse_args()
    publish_table(
        run(build_session("corpus-pipeline"), arguments.data_dir), arguments.output
    )
