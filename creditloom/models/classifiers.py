"""Classifiers, each defined as a dataclass of hyperparameters.

All are fitted on a DataFrame with ``customer_id``, ``inputs`` and ``label``. They scan it several
times, so it should be stored or materialised.
"""

from dataclasses import asdict, dataclass
from threading import Lock

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from creditloom.frames import materialise
from creditloom.functions.inputs import InputExpressions
from creditloom.models import newton
from creditloom.models.bagging import grow_trees
from creditloom.models.linear import LinearModel
from creditloom.models.stored_forest import StoredForest
from creditloom.models.trees import FittedEnsemble
from creditloom.operators.ordering import repeatable_layout
from creditloom.operators.splits import DatasetShape, validate_examples
from creditloom.schema import CUSTOMER, INPUTS, LABEL, SEED

# MLlib holds the whole forest as objects on the driver, so use it only up to this many leaves.
MAX_MLLIB_LEAVES = 250_000


class TrainingSet:
    """Training examples that are validated and partitioned once, then shared across classifiers."""

    def __init__(self, examples: DataFrame):
        self.examples = examples.select(CUSTOMER, INPUTS, LABEL)
        self.rows, self.width = validate_examples(self.examples)
        self._vectors, self._lock = None, Lock()

    @classmethod
    def of(cls, examples: "DataFrame | TrainingSet") -> "TrainingSet":
        """Wrap ``examples`` in a ``TrainingSet`` unless it already is one."""
        return examples if isinstance(examples, cls) else cls(examples)

    def vectors(self) -> DataFrame:
        """Return MLlib features and labels, materialised so training jobs do not carry the lineage."""
        with self._lock:
            if self._vectors is None:
                partitioned = repeatable_layout(self.examples, self.rows)
                features = InputExpressions(partitioned).vector.alias("features")
                self._vectors = materialise(partitioned.select(features, LABEL))
        return self._vectors


@dataclass(frozen=True)
class Logistic:
    """Logistic regression minimising ``c`` times the summed log loss plus half the squared weights.

    The monetary features are nearly collinear, so MLlib's L-BFGS takes hundreds of passes where
    Newton's method takes about ten. MLlib is used only when the inputs are too wide for a Hessian.
    With either solver, a fit that reaches ``max_iterations`` is returned as is, with a warning.
    """

    c: float = 1.0
    max_iterations: int = 1000

    def fit(self, examples: DataFrame | TrainingSet) -> LinearModel:
        training = TrainingSet.of(examples)
        num_rows, width = training.rows, training.width
        if width <= newton.MAX_WIDTH:
            spec = newton.RegressionSpec(tuple(range(width)), penalty=1 / self.c)
            with newton.solver_for(training.examples, num_rows) as solver:
                return solver.solve([spec], self.max_iterations)[0].model(width)
        # MLlib averages the loss over the rows, so divide the penalty by the row count.
        model = LogisticRegression(
            regParam=1 / (self.c * num_rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-8,
        ).fit(training.vectors())
        if model.summary.totalIterations >= self.max_iterations:
            newton.warn_unconverged(self.max_iterations)
        return LinearModel(
            model.intercept, tuple(model.coefficients.toArray().tolist())
        )


@dataclass(frozen=True)
class Forest:
    """A random forest of deep Gini trees on bootstrap samples, with sqrt(n) of n inputs per split.

    Trees grow until their leaves are pure or ``max_depth`` is reached, which gives a leaf for every
    few rows. Each tree's bootstrap sample is therefore capped at about ``max_bootstrap_rows`` rows.
    A forest that could exceed ``MAX_MLLIB_LEAVES`` is grown with one task per tree, without MLlib.
    """

    trees: int = 100
    max_depth: int = 30
    max_bootstrap_rows: int = 100_000
    bins: int = 32
    seed: int = SEED

    def fit(self, examples: DataFrame | TrainingSet) -> FittedEnsemble | StoredForest:
        training = TrainingSet.of(examples)
        sample_size = min(training.rows, self.max_bootstrap_rows)
        rate = sample_size / training.rows
        if self.trees * min(sample_size, 2**self.max_depth) > MAX_MLLIB_LEAVES:
            shape = DatasetShape(training.rows, training.width)
            settings = self.trees, self.max_depth, rate, self.bins, self.seed
            return StoredForest.of(grow_trees(training.examples, shape, *settings))
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            subsamplingRate=rate,
            maxBins=self.bins,
            # Avoid sending all partial trees to the tasks and traversing them again at every level.
            cacheNodeIds=True,
            seed=self.seed,
        )
        return FittedEnsemble("forest", estimator.fit(training.vectors()))


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees on log loss.

    Deep trees need ``min_leaf_rows`` above 1. Otherwise the first tree can fit every row, all later
    trees repeat it, and the model predicts only two distinct probabilities.
    """

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    min_leaf_rows: int = 1
    bins: int = 32
    seed: int = SEED

    def fit(self, examples: DataFrame | TrainingSet) -> FittedEnsemble:
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
        )
        return FittedEnsemble(
            "boosted", estimator.fit(TrainingSet.of(examples).vectors())
        )


Classifier = Logistic | Forest | Boosted

# The classifiers compared by the training job, in tie-break order.
STANDARD_CLASSIFIERS: dict[str, Classifier] = {
    "logistic": Logistic(),
    "forest": Forest(),
    "boosted": Boosted(),
    "boosted_deep": Boosted(max_depth=6, learning_rate=0.3, min_leaf_rows=4),
}


def serialise_settings(classifier: Classifier) -> dict[str, str]:
    """Return a classifier's hyperparameters as strings, so they can be recorded as metadata."""
    return {name: str(value) for name, value in asdict(classifier).items()}
