"""Column names and schemas of the tables shared between jobs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

CUSTOMER = "customer_id"
TIME = "transaction_start_time"

# String columns whose mode and distinct count are used as features.
CATEGORICAL_COLUMNS = ("product_category", "channel_id")

# Product categories used by the scorecard, and the most common payment channels.
BEHAVIOUR_CATEGORIES = (
    "debit",
    "consumption",
    "loan",
    "transfer",
    "phone_bill",
    "utility_bill",
    "game",
    "state_owned_bank",
    "medium_bank",
    "vip_card",
)
COMMON_CHANNELS = ("app", "web", "ussd", "kiosk")

# Placeholder for an unknown category or channel.
MISSING = "missing"

# Default seed for all random operations.
SEED = 42

# Models read the array column INPUTS, train on the 0/1 column LABEL and add PROBABILITY.
INPUTS = "inputs"
LABEL = "label"
PROBABILITY = "risk_probability"


@dataclass(frozen=True)
class Field:
    """A transaction field: ``name`` in files and requests, ``column`` in tables."""

    name: str
    column: str
    data_type: str = "string"
    required: bool = True


TRANSACTION_FIELDS = (
    Field("TransactionId", "transaction_id"),
    Field("AccountId", "account_id"),
    Field("CustomerId", "customer_id"),
    Field("CurrencyCode", "currency_code"),
    Field("CountryCode", "country_code"),
    Field("ProviderId", "provider_id"),
    Field("ProductId", "product_id"),
    Field("ProductCategory", "product_category"),
    Field("ChannelId", "channel_id"),
    Field("Amount", "amount", "double"),
    Field("Value", "value", "double"),
    Field("TransactionStartTime", "transaction_start_time", "timestamp"),
    Field("PricingStrategy", "pricing_strategy", required=False),
    Field("FraudResult", "fraud_result", "int", required=False),
)
FIELDS_BY_NAME = tuple(sorted(TRANSACTION_FIELDS, key=lambda field: field.name))
TRANSACTION_COLUMNS = tuple(field.column for field in TRANSACTION_FIELDS)

# The feed delivers transactions before the fraud check runs.
FEED_FIELDS = tuple(
    field for field in TRANSACTION_FIELDS if field.column != "fraud_result"
)
DELIVERY_FIELDS = (
    Field("DeliveryId", "delivery_id", "bigint"),
    Field("ReceivedAt", "received_at", "timestamp"),
    *FEED_FIELDS,
)

TRANSACTION_SCHEMA = ", ".join(f"{f.column} {f.data_type}" for f in TRANSACTION_FIELDS)
DELIVERY_SCHEMA = ", ".join(f"{f.column} {f.data_type}" for f in DELIVERY_FIELDS)
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"

# The customer features, in column order.
FEATURE_TYPES = {
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": "double",
    "amount_sum": "double",
    "amount_mean": "double",
    "amount_std": "double",
    "amount_min": "double",
    "amount_max": "double",
    "value_sum": "double",
    "value_mean": "double",
    "product_category_nunique": "bigint",
    "product_category_mode": "string",
    "channel_id_nunique": "bigint",
    "channel_id_mode": "string",
    "transaction_hour_mean": "double",
    "transaction_hour_std": "double",
    "transaction_day_mean": "double",
    "transaction_month_nunique": "bigint",
    "transaction_year_max": "int",
}
FEATURES = tuple(FEATURE_TYPES)
RFM_FEATURES = FEATURES[:3]
PROFILE_FEATURES = FEATURES[3:]

# These three features are for reporting only. The rest are model inputs.
_REPORT_ONLY_FEATURES = (
    "product_category_nunique",
    "channel_id_nunique",
    "transaction_year_max",
)
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if FEATURE_TYPES[name] == "string"
)
NUMERIC_FEATURES = tuple(
    name
    for name in FEATURES
    if name not in CATEGORICAL_FEATURES + _REPORT_ONLY_FEATURES
)


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"Required columns are absent from {description}: {', '.join(missing_columns)}"
        )
