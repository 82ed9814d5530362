"""Helpers for building small synthetic test corpora."""

import hashlib
import random
import string
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "root",
    "group",
    "start",
    "end",
    "kind",
    "value",
    "rank",
    "size",
    "no",
    "count",
    "learnt",
    "LEARNT_ROW",
    "repeats",
    "options",
    "listed",
    "slot",
    "label",
    "a.b",
)


def documents(spark, texts, ids=None) -> DataFrame:
    """Create one document row per text, with some null metadata. Ids start at 0 by default."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (
            doc_id,
            text,
            [None, "en", "fr"][i % 3],
            f"src{i % 4}",
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset."""
    return Counter(map(tuple, df.collect()))


def load_sample_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def words(seed: int, count: int) -> list[str]:
    """Generate random words. Duplicates are rare but possible."""
    rng = random.Random(seed)
    lengths = (rng.randint(4, 9) for _ in range(count))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
