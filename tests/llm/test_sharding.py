import math
import random
import zlib
from collections import Counter

import pytest

from creditloom.frames import create_local_df
from creditloom.llm.queries import shard_plan
from creditloom.llm.sharding import plan_shards, write_shards
from tests.llm.support import (
    documents,
    random_text,
    collect_row_counts,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import to_pandas


def assert_contiguous_slots(plan):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in plan.groupby("shard").slot
    )


def test_partitions_grid_into_quadrants(spark):
    rows = [(i, f"{i:04d}", i % 20, i // 20 * 1000.0, "same") for i in range(400)]
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, x int, y double, z string"
    )
    plan = to_pandas(plan_shards(docs, ["z", "x", "y"], target_bytes=500), "doc_id")
    assert plan.shard.tolist() == [2 * (i % 20 >= 10) + (i >= 200) for i in range(400)]
    assert_contiguous_slots(plan)


def test_shard_sizes_are_balanced_despite_source_and_text_skew(spark, many_partitions):
    rng = random.Random(7)
    texts = [random_text(i % 1900, rng.choice([1, 3, 20])) for i in range(2000)] + [
        random_text(0, 9)
    ] * 1000
    docs = documents(spark, texts).replace("src1", "src0")
    plan = plan_shards(docs, ["source", "n_chars", "lang"], shards=5)
    assignments = to_pandas(plan, "doc_id").assign(text=texts)
    sizes = assignments.groupby("shard")["size"].sum()
    assert sizes.tolist() == pytest.approx([sizes.mean()] * 5, rel=0.01)
    assert (assignments[:2000].groupby("text").shard.nunique() == 1).all()
    assert_contiguous_slots(assignments)
    repartitioned = docs.repartition(7, "text")
    assert collect_row_counts(
        plan_shards(repartitioned, ["source", "n_chars", "lang"], shards=5)
    ) == collect_row_counts(plan)


def test_plans_and_writes_all_edge_case_rows(spark, tmp_path):
    rows = [(0, None, None), (1, "", math.inf), (None, "b", -1e308)] + [
        (2, "é", 1e308)
    ] * 2
    rows += [(5, "x" * 10**6, 0.0)]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string, x double")
    )
    plan = plan_shards(docs, ["x", "size"], shards=3)
    expected = [(doc_id, len((text or "").encode()) + 1) for doc_id, text, _ in rows]
    assert collect_row_counts(plan.select("doc_id", "size")) == Counter(expected)
    assert_contiguous_slots(to_pandas(plan))
    write_shards(docs, plan, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(written.drop("shard")) == collect_row_counts(docs)
    assert collect_row_counts(written.select("doc_id", "shard")) == collect_row_counts(
        plan.select("doc_id", "shard")
    )


def test_handles_empty_input_and_requires_shard_count_or_target_size(spark):
    assert plan_shards(documents(spark, []), ["lang"], shards=2).count() == 0
    with pytest.raises(ValueError, match="either"):
        plan_shards(documents(spark, []), ["lang"])


def test_report_is_valid_and_balanced_on_sample_data(spark, small_dir):
    encoded = {
        doc_id: text.encode()
        for doc_id, text in sorted(load_sample_texts(small_dir).items())
    }
    plan = to_pandas(shard_plan(spark, small_dir), "doc_id")
    assert plan["size"].to_dict() == {
        doc_id: len(raw) + 1 for doc_id, raw in encoded.items()
    }
    assert plan.text_crc32.tolist() == list(map(zlib.crc32, encoded.values()))
    sizes = plan.groupby("shard")["size"].sum()
    assert sizes.to_dict() == pytest.approx(
        dict.fromkeys(range(8), sizes.mean()), rel=0.05
    )
    assert (plan.groupby("text_crc32").shard.nunique() == 1).all()
    assert (plan.law == "bytes").all() and plan.grown_shard.isna().all()
    assert_contiguous_slots(plan)
