"""Document quality classifier, co-trained on a few labels and many unlabelled documents.

One classifier uses text content and the other uses page metadata (see ``quality_views``). In each
round, both score all unlabelled documents, and each is refitted with the other's confident
predictions as pseudo-labels (Blum and Mitchell, 1998). A quarter of the true labels are held out
from weight fitting and used to calibrate and combine the two views. Holdout documents still
contribute to term counts, because rare toxic terms need every available label, but a document's own
contribution is excluded from its training features (leave-one-out).

Term counts cover every labelled or pseudo-labelled document. A term is counted once per family
(near-duplicate group) and label, whichever members contain it, so duplicated text cannot dominate.
Only each view's few dozen weights are fitted on a bounded sample, which contains at most one
document per family and label.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    sliced_udf,
    slice_by_bytes,
)
from creditloom.llm.corpus import ID_COL, TEXT_COL, row_key, unique_column_name
from creditloom.llm.quality_views import (
    DESCRIPTION_SCHEMA,
    TAG_BUCKETS,
    TERM_BITS,
    Logistic,
    content_features,
    describe,
    page_features,
    probability,
    unpack_terms,
)
from creditloom.operators.bloom import may_match

_SCORES_SCHEMA = "struct<content: double, page: double, score: double>"
_HOLDOUT_MODULUS = 4
_L2_PENALTY = 1.0

# Maps a batch of examples to labels for each view and for term counting: 0, 1, or -1 (unlabelled).
_LabelFn = Callable[[pa.RecordBatch], dict[str, np.ndarray]]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters.

    ``metadata`` lists the page view's categorical columns. A view's prediction becomes a
    pseudo-label if its calibrated probability is at least ``min_confidence``, unless the other view
    confidently predicts the opposite class. Weights are fitted on at most ``max_fit_rows`` labelled
    and ``max_fit_rows`` pseudo-labelled documents, sampled by hash.
    """

    metadata: Sequence[str] = ("source", "lang")
    rounds: int = 2
    min_confidence: float = 0.9
    max_fit_rows: int = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Broadcast term counts, a calibrated model per view, and a model that combines the two."""

    metadata: Sequence[str]
    lexicon: Broadcast
    content: Logistic
    page: Logistic
    combined: Logistic

    def scores(
        self, terms: pa.Array, style: pa.Array, layout: pa.Array, tags: pa.Array
    ) -> pa.Array:
        """Return each document's probability of being good, per view and combined."""
        content_logits = self.content.log_odds(
            content_features(self.lexicon.value, terms, style)
        )
        page_logits = self.page.log_odds(page_features(layout, tags))
        combined_logits = self.combined.log_odds(
            np.column_stack([content_logits, page_logits])
        )
        columns = [
            probability(logits)
            for logits in (content_logits, page_logits, combined_logits)
        ]
        return pa.StructArray.from_arrays(columns, ["content", "page", "score"])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel | None:
    """Co-train a model on ``docs``, given ``labels`` (``doc_id``, ``is_good``) for a subset.

    Null labels and IDs are treated as unlabelled, and conflicting labels as bad. Texts without
    words are ignored, and null metadata is treated as its own category. Returns ``None`` if either
    class has no usable examples, e.g. for empty input.
    """
    examples = stored(_build_examples(docs, labels, settings), "quality-examples")
    candidates = stored(_select_representatives(examples), "quality-representatives")
    counts = dict(candidates.groupBy("label").count().collect())
    if not (counts.get(0) and counts.get(1)):
        return None
    sample_keys = stored(
        _sample_examples(candidates, counts, settings.max_fit_rows).select("row"),
        "quality-draw",
    )
    sample = (
        examples.filter(may_match(sample_keys, "row"))
        .join(sample_keys, "row")
        .dropDuplicates(["row"])
    )
    sample = stored(sample, "quality-sample")
    examples = _cluster_by_family(examples)
    model = None
    for _ in range(settings.rounds + 1):
        label_fn = partial(_assign_pseudo_labels, model, settings.min_confidence)
        model = _fit_views(examples, sample, label_fn, settings.metadata)
    return model


def with_quality(
    docs: DataFrame, model: QualityModel | None, output_col: str = "quality"
) -> DataFrame:
    """Add ``output_col``, a struct with the probability that the document is good according to
    the ``content`` view, the ``page`` view and both combined (``score``).

    Each row is scored independently on its full text. Text that is null or has no letters or
    digits scores 0. If ``model`` is ``None``, all other text scores 0.5.
    """

    def constant_scores(value: float) -> Column:
        return F.struct(*[F.lit(value)] * 3).cast(_SCORES_SCHEMA)

    def score_batch(texts: pa.Array, tags: pa.Array) -> pa.Array:
        terms, _, style, layout = describe(texts).flatten()
        return model.scores(terms, style, layout, tags)

    scores = (
        sliced_udf(score_batch, _SCORES_SCHEMA)(
            TEXT_COL, _hash_metadata(model.metadata)
        )
        if model
        else constant_scores(0.5)
    )
    has_words = F.col(TEXT_COL).rlike(r"[\p{L}\p{N}]")
    return docs.withColumn(
        output_col, F.when(has_words, scores).otherwise(constant_scores(0.0))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel | None, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``with_quality`` score is at least ``min_score``, unchanged."""
    temp_col = unique_column_name(docs, "quality")
    return (
        with_quality(docs, model, temp_col)
        .filter(F.col(temp_col)["score"] >= min_score)
        .drop(temp_col)
    )


def _assign_pseudo_labels(
    model: QualityModel | None, min_confidence: float, examples: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Return each view's training labels: the true label, or else the other view's prediction."""
    true_labels = examples["label"].fill_null(-1).to_numpy()
    train_labels = np.where(
        examples["held_out"].to_numpy(zero_copy_only=False), -1, true_labels
    )
    if model is None:
        return {"content": train_labels, "page": train_labels, "terms": true_labels}
    scores = model.scores(
        *(examples[name] for name in ("terms", "style", "layout", "tags"))
    )

    def predict_labels(view: str) -> np.ndarray:
        p = scores.field(view).to_numpy()
        return np.select([p >= min_confidence, p <= 1 - min_confidence], [1, 0], -1)

    content_pred = predict_labels("content")
    page_pred = predict_labels("page")
    can_pseudo_label = (true_labels < 0) & (
        (content_pred == page_pred) | (content_pred < 0) | (page_pred < 0)
    )
    return {
        "content": np.where(can_pseudo_label, page_pred, train_labels),
        "page": np.where(can_pseudo_label, content_pred, train_labels),
        "terms": np.where(can_pseudo_label, page_pred, true_labels),
    }


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    non_empty = (batch for batch in batches if batch.num_rows)
    return (
        batch.slice(*extent)
        for batch in non_empty
        for extent in slice_by_bytes(batch["terms"])
    )


def _hash_metadata(metadata_cols: Sequence[str]) -> Column:
    hashes = (F.hash(F.lit(name), F.col(name).cast("string")) for name in metadata_cols)
    return F.array(*(F.pmod(value, TAG_BUCKETS) for value in hashes)).cast("array<int>")


def _build_examples(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig
) -> DataFrame:
    """Extract features for every document that contains words and join its label, if any."""
    description = sliced_udf(describe, DESCRIPTION_SCHEMA)(TEXT_COL).alias(
        "description"
    )
    features = docs.select(
        row_key().alias("row"),
        _hash_metadata(settings.metadata).alias("tags"),
        description,
    ).select("row", "tags", "description.*")
    features = features.filter(F.length("terms") > 0).withColumn(
        ID_COL, F.col("row")[ID_COL]
    )
    doc_labels = labels.groupBy(ID_COL).agg(
        F.min(F.col("is_good").cast("int")).alias("label")
    )
    examples = features.join(doc_labels, ID_COL, "left").drop(ID_COL)
    return examples.withColumn("held_out", F.pmod("family", _HOLDOUT_MODULUS) == 0)


def _cluster_by_family(examples: DataFrame) -> DataFrame:
    """Make each family's rows contiguous and add the family size as ``members``."""
    sizes = examples.groupBy("family").agg(F.count("*").alias("members"))
    sizes = stored(sizes.filter(F.col("members") > 1), "quality-families")
    may_have_duplicates = may_match(sizes.select("family"), "family")
    # A sort-merge join orders rows by family and still lets Spark split a skewed one across tasks.
    clustered = stored(
        examples.filter(may_have_duplicates).join(
            sizes.hint("merge"), "family", "left"
        ),
        "quality-kin",
    )
    return (
        examples.filter(~may_have_duplicates)
        .unionByName(clustered, allowMissingColumns=True)
        .fillna(1, "members")
    )


def _select_representatives(examples: DataFrame) -> DataFrame:
    """Select one row per family and label, or one unlabelled row if the family has no labels."""

    def first_with_label(label: int | None) -> Column:
        return F.min(F.when(F.col("label").eqNullSafe(label), F.struct("row", "label")))

    labelled = F.array_compact(F.array(first_with_label(0), first_with_label(1)))
    selected = F.when(F.size(labelled) > 0, labelled).otherwise(
        F.array(first_with_label(None))
    )
    return (
        examples.groupBy("family")
        .agg(selected.alias("chosen"))
        .select(F.inline("chosen"))
    )


def _sample_examples(
    examples: DataFrame, counts: dict[int | None, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` each of labelled (stratified by class) and unlabelled examples."""
    num_bad = min(
        max(round(max_rows * counts[0] / (counts[0] + counts[1])), 1), max_rows - 1
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("row"), 1) / 2.0**63

    def sample_stratum(label: int | None, num_rows: int) -> DataFrame:
        is_candidate = uniform_hash <= (1.1 * num_rows + 100) / counts.get(label, 1)
        return (
            examples.filter(F.col("label").eqNullSafe(label) & is_candidate)
            .sort(uniform_hash)
            .limit(num_rows)
        )

    return (
        sample_stratum(0, num_bad)
        .union(sample_stratum(1, max_rows - num_bad))
        .union(sample_stratum(None, max_rows))
    )


def _count_terms(examples: DataFrame, label_fn: _LabelFn) -> np.ndarray:
    """Build the lexicon for ``content_features``. Its size is independent of the corpus size.

    Each distinct (family, label, term) is counted once. Families contained in a single batch slice
    are counted locally; only terms of families that span slices are shuffled for deduplication.
    """
    num_columns = (1 << TERM_BITS) + 1
    field_names = ["family", "cell", "count"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_columns, np.int64)
        for batch in _slice_batches(batches):
            terms, row_ids = unpack_terms(batch["terms"])
            label_offsets = label_fn(batch)["terms"] * num_columns
            cells = np.append(
                label_offsets[row_ids] + terms, label_offsets + num_columns - 1
            )
            families, first_rows, family_ids, members_in_batch = np.unique(
                batch["family"],
                return_index=True,
                return_inverse=True,
                return_counts=True,
            )
            keys = np.sort(
                (np.append(family_ids[row_ids], family_ids) * len(counts) + cells)[
                    cells >= 0
                ]
            )
            family_ids, cells = np.divmod(
                keys[np.diff(keys, prepend=-1) > 0], len(counts)
            )
            is_split = (members_in_batch < batch["members"].to_numpy()[first_rows])[
                family_ids
            ]
            np.add.at(counts, cells[~is_split], 1)
            family_ids = families[family_ids[is_split]]
            cells = cells[is_split].astype(np.int32)
            yield pa.record_batch(
                [family_ids, cells, np.ones(len(cells), np.int64)], field_names
            )
        cells = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            [pa.nulls(len(cells), pa.int64()), cells, counts[cells]], field_names
        )

    partial_counts = examples.mapInArrow(
        count_partition, "family bigint, cell int, count bigint"
    )
    deduplicated_count = F.when(F.col("family").isNull(), F.sum("count")).otherwise(1)
    by_cell = (
        partial_counts.groupBy("family", "cell")
        .agg(deduplicated_count.alias("count"))
        .groupBy("cell")
    )
    totals = by_cell.agg(F.sum("count").cast("float").alias("count")).toArrow()
    lexicon = np.zeros(2 * num_columns, np.float32)
    lexicon[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return lexicon.reshape(2, num_columns)


def _fit_views(
    examples: DataFrame,
    sample: DataFrame,
    label_fn: _LabelFn,
    metadata_cols: Sequence[str],
) -> QualityModel:
    lexicon = examples.sparkSession.sparkContext.broadcast(
        _count_terms(examples, label_fn)
    )
    passthrough_cols = ["family", "label", "held_out", "layout", "tags"]

    def add_content_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            *view_labels, term_labels = [
                pa.array(values, pa.int32()) for values in label_fn(batch).values()
            ]
            content = content_features(
                lexicon.value, batch["terms"], batch["style"], term_labels
            )
            columns = [
                *batch.select(passthrough_cols).columns,
                *view_labels,
                matrix_to_list_array(content.astype(np.float32)),
            ]
            yield pa.record_batch(
                columns, [*passthrough_cols, "content_label", "page_label", "content"]
            )

    added_ddl = "content_label int, page_label int, content array<float>"
    table = sample.mapInArrow(
        add_content_features, f"{sample[passthrough_cols].schema.toDDL()}, {added_ddl}"
    ).toArrow()
    table = table.sort_by([("family", "ascending"), ("label", "ascending")])
    true_labels = table["label"].fill_null(-1).to_numpy()

    def select_labelled(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row mask and its labels. Fall back to all true labels if a class is missing."""
        labels = labels if {0, 1} <= set(labels.tolist()) else true_labels
        return labels >= 0, labels[labels >= 0]

    holdout_mask, holdout_labels = select_labelled(
        np.where(table["held_out"].to_numpy(), true_labels, -1)
    )
    view_features = {
        "content": list_array_to_matrix(table["content"]),
        "page": page_features(table["layout"], table["tags"]),
    }
    models = {}
    for view, features in view_features.items():
        train_mask, train_labels = select_labelled(
            table[f"{view}_label"].fill_null(-1).to_numpy()
        )
        view_model = Logistic.fit(features[train_mask], train_labels, _L2_PENALTY)
        models[view] = view_model.calibrated(features[holdout_mask], holdout_labels)
    holdout_logits = np.column_stack(
        [
            models[view].log_odds(view_features[view][holdout_mask])
            for view in view_features
        ]
    )
    return QualityModel(
        metadata_cols,
        lexicon,
        **models,
        combined=Logistic.calibrate(holdout_logits, holdout_labels),
    )
