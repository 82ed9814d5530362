"""Grid search with stratified cross-validation, scored by exact ROC AUC."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import map_concurrently, materialise
from creditloom.models.base import RiskModel, predict_all
from creditloom.models.classifiers import (
    Boosted,
    Classifier,
    Forest,
    Logistic,
    TrainingSet,
)
from creditloom.models.newton import MAX_WIDTH, RegressionSpec, solver_for
from creditloom.operators.metrics import roc_auc
from creditloom.operators.splits import (
    DatasetShape,
    validate_examples,
    stratified_folds,
)
from creditloom.schema import CUSTOMER, INPUTS, LABEL


def grid(classifier: type[Classifier], **params: Sequence) -> list[Classifier]:
    """Build one candidate for each combination of hyperparameter values."""
    return [
        classifier(**dict(zip(params, values))) for values in product(*params.values())
    ]


LOGISTIC_GRID = tuple(grid(Logistic, c=[0.001, 0.01, 0.1, 1.0]))
TREE_GRID = (
    *grid(Forest, trees=[20, 50], max_depth=[4, 8]),
    *grid(Boosted, trees=[10, 25], max_depth=[2, 3], learning_rate=[0.1, 0.3]),
)


class Trial(NamedTuple):
    """A candidate's ROC AUC statistics across folds."""

    candidate_no: int
    candidate: Classifier
    mean_auc: float
    min_auc: float
    max_auc: float


def cross_validate(
    examples: DataFrame, candidates: Sequence[Classifier], folds: int = 5
) -> list[Trial]:
    """Evaluate each candidate with stratified k-fold cross-validation.

    ``examples`` is a stored or materialised table of ``customer_id``, ``label`` and ``inputs``.
    """
    shape = validate_examples(examples, per_class=folds)
    folds_df = materialise(
        stratified_folds(examples.select(CUSTOMER, LABEL, INPUTS), folds)
    )
    fold_numbers = range(1, folds + 1)
    models = _fit_fold_models(folds_df, shape, list(product(candidates, fold_numbers)))

    def predict_held_out(fold: int) -> DataFrame:
        fitted = {
            str(i): models[candidate, fold] for i, candidate in enumerate(candidates, 1)
        }
        return predict_all(
            fitted, folds_df.filter(F.col("fold") == fold), "fold", LABEL
        )

    predictions = reduce(DataFrame.unionByName, map(predict_held_out, fold_numbers))
    auc_rows = roc_auc(predictions, ["model_name", "fold"]).collect()
    trials = []
    for i, candidate in enumerate(candidates, 1):
        aucs = [row.roc_auc for row in auc_rows if row.model_name == str(i)]
        trials.append(Trial(i, candidate, fmean(aucs), min(aucs), max(aucs)))
    return trials


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean ROC AUC. Ties go to the earliest candidate."""
    return max(trials, key=lambda trial: (trial.mean_auc, -trial.candidate_no))


def _fit_fold_models(
    folds_df: DataFrame, shape: DatasetShape, jobs: list[tuple[Classifier, int]]
) -> dict[tuple[Classifier, int], RiskModel]:
    """Fit each job with its fold held out. Narrow logistic grids share passes; others use MLlib."""
    num_rows, width = shape
    if width <= MAX_WIDTH and all(
        isinstance(candidate, Logistic) for candidate, _ in jobs
    ):
        columns = tuple(range(width))
        with solver_for(folds_df, num_rows) as solver:
            fits = solver.solve(
                [RegressionSpec(columns, 1 / clf.c, fold) for clf, fold in jobs]
            )
        return {job: fit.model(width) for job, fit in zip(jobs, fits)}

    spark = folds_df.sparkSession
    folds = sorted({fold for _, fold in jobs})
    train_dfs = (folds_df.filter(F.col("fold") != fold) for fold in folds)
    training_sets = dict(zip(folds, map_concurrently(spark, TrainingSet, train_dfs)))

    def get_largest_variant(candidate: Classifier) -> Classifier:
        """Return the boosted variant with the most trees; smaller ones are its prefixes."""
        if not isinstance(candidate, Boosted):
            return candidate
        boosted = (other for other, _ in jobs if isinstance(other, Boosted))
        variants = (
            other
            for other in boosted
            if replace(other, trees=candidate.trees) == candidate
        )
        return max(variants, key=lambda other: other.trees)

    def get_model(job: tuple[Classifier, int]) -> RiskModel:
        candidate, fold = job
        if job in fitted:
            return fitted[job]
        full_model = fitted[get_largest_variant(candidate), fold].as_trees(spark)
        return replace(full_model, trees=full_model.trees[: candidate.trees])

    fit_jobs = [
        (candidate, fold)
        for candidate, fold in jobs
        if get_largest_variant(candidate) == candidate
    ]
    models = map_concurrently(
        spark, lambda job: job[0].fit(training_sets[job[1]]), fit_jobs
    )
    fitted = dict(zip(fit_jobs, models))
    return dict(zip(jobs, map_concurrently(spark, get_model, jobs)))
