"""Variable selection, fitting and comparison for interpretable logistic scorecards.

``examples`` is a stored or materialised table of ``customer_id``, ``label`` and ``inputs``, and
``names`` lists the variable name for each element of ``inputs``.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.functions.policy import risk_direction
from creditloom.models.base import predict_all
from creditloom.models.newton import RegressionSpec, Solver, solver_for
from creditloom.models.stepwise import ForwardSearch
from creditloom.operators.metrics import roc_auc
from creditloom.operators.splits import validate_examples, stratified_split
from creditloom.schema import CUSTOMER, LABEL, SEED

# Candidates within this tolerance of the lowest BIC are tied; ties are broken by ascending name.
BIC_TIE = 1e-6

TRADITIONAL_VARIABLES = ("basic_score",)


class SelectionStep(NamedTuple):
    """The variable added in one selection step, with the resulting model's deviance and BIC."""

    step_no: int
    variable_name: str | None
    deviance: float
    bic: float


STEP_SCHEMA = "step_no int, variable_name string, deviance double, bic double"


class Comparison(NamedTuple):
    """A ``report`` with one row per scorecard, and their ``predictions`` on the test set."""

    report: DataFrame
    predictions: DataFrame


def select_by_bic(examples: DataFrame, names: Sequence[str]) -> list[SelectionStep]:
    """Run forward selection until the Bayesian information criterion (BIC) stops decreasing.

    Step 0 is the intercept-only model. Each later step tries every unused variable, warm-starting
    from the current model. Candidates are fitted to convergence unless proven worse than the best.
    """
    row_count = examples.count()
    if not row_count:
        raise ValueError("Selecting variables needs customers with a known outcome")
    with solver_for(examples, row_count) as solver:
        return _selection_steps(solver, row_count, names)


def _selection_steps(
    solver: Solver, row_count: int, names: Sequence[str]
) -> list[SelectionStep]:
    bic_penalty = math.log(row_count)
    (best_fit,) = solver.solve([RegressionSpec(())])
    steps = [SelectionStep(0, None, 2 * best_fit.loss, 2 * best_fit.loss + bic_penalty)]
    search = ForwardSearch(solver, len(names))
    while len(best_fit.regression.columns) < len(names):
        fits = search.contenders(best_fit, BIC_TIE)
        min_loss = min(fit.loss for fit in fits)
        tied_fits = (fit for fit in fits if 2 * (fit.loss - min_loss) <= BIC_TIE)
        best_fit = min(tied_fits, key=lambda fit: names[fit.regression.columns[-1]])
        bic = 2 * best_fit.loss + len(best_fit.coefficients) * bic_penalty
        if bic >= steps[-1].bic:
            break
        added_variable = names[best_fit.regression.columns[-1]]
        steps.append(SelectionStep(len(steps), added_variable, 2 * best_fit.loss, bic))
    return steps


def scorecard_coefficients(examples: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fit a ridge model on all variables; return coefficients, odds ratios and risk directions."""
    with solver_for(examples, validate_examples(examples).rows) as solver:
        (fit,) = solver.solve([RegressionSpec(tuple(range(len(names))), penalty=1.0)])
    rows = zip(["intercept", *names], fit.coefficients.tolist())
    df = create_local_df(
        examples.sparkSession, rows, "variable_name string, coefficient double"
    )
    coef_col = F.col("coefficient")
    return df.withColumns(
        {"odds_ratio": F.exp(coef_col), "direction": risk_direction(coef_col)}
    )


def compare_scorecards(
    examples: DataFrame,
    names: Sequence[str],
    baseline: Sequence[str] = TRADITIONAL_VARIABLES,
    seed: int = SEED,
) -> Comparison:
    """Evaluate three scorecards on the same 20% holdout of customers.

    Model 'a' uses the ``baseline`` variables, 'b' uses all variables, and 'c' uses those selected
    by BIC on the training set. ``lift`` is a model's relative gain in ROC AUC over 'a'.
    """
    split_df = stratified_split(examples, seed=seed)
    train_df = split_df.filter("NOT is_test")
    row_count = validate_examples(train_df).rows
    with solver_for(train_df, row_count) as solver:
        selected = [
            step.variable_name
            for step in _selection_steps(solver, row_count, names)[1:]
        ]
        variables = {"a": list(baseline), "b": list(names), "c": selected}
        input_indices = [
            tuple(map(names.index, subset)) for subset in variables.values()
        ]
        fits = solver.solve(
            [RegressionSpec(indices, penalty=1.0) for indices in input_indices]
        )
    models = {name: fit.model(len(names)) for name, fit in zip(variables, fits)}
    predictions_df = predict_all(models, split_df.filter("is_test"), CUSTOMER, LABEL)

    aucs = {row.model_name: row.roc_auc for row in roc_auc(predictions_df).collect()}
    report_df = create_local_df(
        examples.sparkSession,
        [
            (name, ",".join(sorted(subset)), aucs[name])
            for name, subset in variables.items()
        ],
        "model_name string, variables string, roc_auc double",
    )
    lift = F.try_divide("roc_auc", F.lit(aucs["a"]).cast("double")) - 1
    return Comparison(report_df.withColumn("lift", lift), predictions_df)
