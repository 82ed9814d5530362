"""Scorecard variables: seven traditional variables, plus four per behaviour category."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import materialise
from creditloom.functions import sql_text
from creditloom.functions.numbers import zero_if_null, signed_log
from creditloom.functions.times import TimestampLike, elapsed_days
from creditloom.operators.features import clean_customer_transactions, snapshot_time
from creditloom.operators.joins import Lookup
from creditloom.operators.preprocessing import Preprocessor
from creditloom.schema import BEHAVIOUR_CATEGORIES, CUSTOMER, INPUTS, TIME

# Name suffixes that identify monetary variables.
MONEY_SUFFIXES = ("_transaction", "_monetary", "_std")


@dataclass(frozen=True)
class ScorecardMatrix:
    """Per-customer ``rows`` with ``raw_values`` and ``inputs`` arrays, in ``names`` order."""

    names: list[str]
    rows: DataFrame


def basic_variables(
    transactions: DataFrame,
    registrations: DataFrame,
    cards: DataFrame,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Compute the seven traditional variables for every paying customer, registered or not."""
    per_card = (
        clean_customer_transactions(transactions, "account_id")
        .groupBy(CUSTOMER, "account_id")
        .agg(
            F.count("*").alias("uses"),
            F.count("amount").alias("amounts"),
            F.sum("amount").alias("total"),
            F.max("amount").alias("largest"),
        )
    )
    credit_cards = cards.filter("card_type = 'credit'").select(
        "account_id", F.lit(True).alias("is_credit")
    )
    with_card_type = Lookup(credit_cards, "account_id").join(
        per_card, key_source=transactions
    )
    credit_txn_count = zero_if_null(F.sum(F.when(F.col("is_credit"), F.col("uses"))))
    spending = with_card_type.groupBy(CUSTOMER).agg(
        F.sum("uses").alias("trans_count"),
        F.try_divide(F.sum("total"), F.sum("amounts")).alias("avg_transaction"),
        F.max("largest").alias("max_transaction"),
        (credit_txn_count / F.sum("uses")).alias("credit_debit_ratio"),
    )
    card_counts = cards.groupBy(CUSTOMER).agg(F.count("*").alias("card_count"))
    customers = spending.join(registrations, CUSTOMER, "left").join(
        card_counts, CUSTOMER, "left"
    )
    return customers.select(
        CUSTOMER,
        "basic_score",
        elapsed_days(F.col("registered_at"), snapshot_time(transactions, as_of)).alias(
            "reg_days"
        ),
        "trans_count",
        "avg_transaction",
        "max_transaction",
        "credit_debit_ratio",
        zero_if_null(F.col("card_count")).alias("card_count"),
    )


def rfms_by_category(
    transactions: DataFrame,
    categories: Sequence[str] = BEHAVIOUR_CATEGORIES,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Compute recency, frequency, mean amount and sample stddev per customer and category.

    A category with no transactions has frequency 0 and three nulls. Transactions are aggregated
    in long format, and only the much smaller result is pivoted.
    """
    categories_sql = sql_text.array(map(sql_text.text, categories))
    category_no = F.expr(
        f"array_position({categories_sql}, product_category) AS category_no"
    )
    long_df = (
        clean_customer_transactions(transactions, "product_category")
        .groupBy(CUSTOMER, category_no)
        .agg(
            F.max(TIME).alias("last_time"),
            F.count("*").alias("frequency"),
            F.avg("amount").alias("monetary"),
            F.stddev_samp("amount").alias("std"),
        )
    )
    days = elapsed_days(F.col("last_time"), snapshot_time(transactions, as_of))

    pivot_exprs = {}
    for index, category in enumerate(categories, 1):
        for measure in ("recency", "frequency", "monetary", "std"):
            value = f"max({measure}) FILTER (WHERE category_no = {index})"
            is_count = measure == "frequency"
            pivot_exprs[f"{category}_{measure}"] = (
                f"coalesce({value}, 0)" if is_count else value
            )
    return (
        long_df.withColumn("recency", days)
        .groupBy(CUSTOMER)
        .agg(*sql_text.columns(pivot_exprs))
    )


def all_variables(
    transactions: DataFrame, registrations: DataFrame, cards: DataFrame
) -> DataFrame:
    """Join the basic and behaviour variables into one row per paying customer."""
    basic = basic_variables(transactions, registrations, cards)
    return basic.join(rfms_by_category(transactions), CUSTOMER)


def scorecard_matrix(variables: DataFrame) -> ScorecardMatrix:
    """Prepare ``all_variables`` for logistic models: log-transform amounts, impute, standardise."""
    variables = materialise(variables)
    names = variables.drop(CUSTOMER).columns
    raw_values = F.expr(sql_text.array(map(sql_text.known, names)))
    log_exprs = {
        name: signed_log(F.col(name)) for name in names if name.endswith(MONEY_SUFFIXES)
    }
    log_scaled = variables.withColumn("raw_values", raw_values).withColumns(log_exprs)
    prepared = Preprocessor.fit(log_scaled, numeric=names, categorical=()).transform(
        log_scaled
    )
    return ScorecardMatrix(names, prepared.select(CUSTOMER, "raw_values", INPUTS))
