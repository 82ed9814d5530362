"""Tests for the corpus pipeline. All email addresses and low-quality texts are synthetic."""

import random

import pyarrow as pa

import corpus_pipeline
from creditloom.frames import create_local_df, stored
from creditloom.llm.queries import load_standard_vocabulary
from creditloom.sources.tables import table_location
from tests.llm.support import documents, with_conflicting_columns, words


def sentence(seed: int) -> str:
    return " ".join(random.Random(seed).choices(words(0, 300), k=80))


def test_pipeline_applies_all_stages(spark, tmp_path):
    high_quality = [sentence(i) + f" a{i}@b.example" * (i >= 40) for i in range(44)]
    low_quality = [sentence(i).upper().replace(" ", "$$ ") for i in range(100, 140)]
    long_text = " ".join(map(sentence, range(1000, 1400)))
    other_dropped = [
        high_quality[0],
        f"{high_quality[1]} more",
        f"{sentence(200)} {sentence(201)}",
        None,
        "",
    ]
    texts = [
        *high_quality,
        *low_quality,
        *other_dropped,
        long_text,
        long_text,
        sentence(300),
    ]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, texts, [*range(90), 89, None])
        ),
        "labels": create_local_df(
            spark,
            [(i, int(i < 44), 0) for i in range(80)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": create_local_df(
            spark, [(0, sentence(201))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_location(str(tmp_path), name))

    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
    decoded = (
        load_standard_vocabulary()
        .decode(result["token_ids"].combine_chunks())
        .cast(pa.string())
    )
    expected = {i: sentence(i) + " [EMAIL]" * (i >= 40) for i in range(44)}
    expected |= {89: long_text, None: sentence(300)}
    assert result.num_rows == len(expected)
    assert dict(zip(result["doc_id"].to_pylist(), decoded.to_pylist())) == expected


def test_stages_preserve_schema_on_empty_input(spark, tiny_dir):
    docs = stored(documents(spark, []), "documents")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tiny_dir)
        assert result.count() == 0
        assert result.dtypes == docs.dtypes or name == "tokenization"


def test_stages_accept_a_row_of_nulls(spark, tiny_dir):
    docs = documents(spark, [None], [None]).replace("src0", None)
    counts = [
        stage(spark, docs, tiny_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 1, 1, 1, 1]
