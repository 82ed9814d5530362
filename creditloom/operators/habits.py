"""Per-customer mode and distinct count of the categorical columns (category and channel).

Spark's ``mode`` and ``collect_set`` would hold all of a customer's distinct values in one buffer.
Instead, the few values (items) that cover nearly all rows each get a dedicated counter in the main
per-customer aggregation. Only rows with other, rare items are grouped by customer and item.
The result is exact regardless of which items are treated as common.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row

from creditloom.functions import sql_text
from creditloom.schema import CUSTOMER, CATEGORICAL_COLUMNS, MISSING

MAX_COUNTERS = 24


@dataclass(frozen=True)
class CommonItems:
    """The items that have a dedicated counter, for each of ``CATEGORICAL_COLUMNS``."""

    items: Mapping[str, Iterable[str]]

    @classmethod
    def of(cls, combinations: Iterable[Row]) -> "CommonItems":
        """Select the most frequent items from rows of ``CATEGORICAL_COLUMNS`` and ``uses`` counts."""
        counts = {column: Counter() for column in CATEGORICAL_COLUMNS}
        for row in combinations:
            for column in CATEGORICAL_COLUMNS:
                if row[column] is not None:
                    counts[column][row[column]] += row.uses
        return cls(
            {
                column: set(dict(counts[column].most_common(MAX_COUNTERS)))
                for column in CATEGORICAL_COLUMNS
            }
        )

    def covers(self, row: Row) -> bool:
        """Return whether every non-null item in ``row`` is a common item."""
        return all(
            row[column] is None or row[column] in self.items[column]
            for column in CATEGORICAL_COLUMNS
        )

    def measures(self) -> list[Column]:
        """Return the ``<column>_uses`` aggregates: row counts per common item, ordered by item."""
        agg_exprs = {}
        for column in CATEGORICAL_COLUMNS:
            counts = (
                f"count(*) FILTER (WHERE {column} = {item})"
                for item in self._sql(column)
            )
            agg_exprs[f"{column}_uses"] = sql_text.array(counts)
        return sql_text.columns(agg_exprs)

    def rare_items(self, df: DataFrame) -> DataFrame:
        """Return one ``(customer_id, habit_no, item)`` row per occurrence of a rare item."""
        rare_exprs = (
            f"IF({c} IN ({', '.join(self._sql(c))}), NULL, {c})"
            for c in CATEGORICAL_COLUMNS
        )
        items = df.selectExpr(
            CUSTOMER, f"posexplode({sql_text.array(rare_exprs)}) AS (habit_no, item)"
        )
        return items.filter("item IS NOT NULL")

    def features(self, with_rare: bool) -> list[Column]:
        """Derive ``<column>_nunique`` and ``<column>_mode`` from ``measures`` and any rare stats."""
        feature_exprs = {}
        for column in CATEGORICAL_COLUMNS:
            counts = f"{column}_uses"
            max_count = f"array_max({column}_uses)"
            top_item = f"{sql_text.array(self._sql(column))}[array_position({counts}, {max_count}) - 1]"
            sort_key = (
                f"IF({max_count} > 0, {_mode_sort_key(max_count, top_item)}, NULL)"
            )
            distinct_count = f"bigint(size(array_remove({counts}, 0)))"
            if with_rare:
                sort_key = f"least({sort_key}, {column}_rare_standing)"
                distinct_count = (
                    f"{distinct_count} + coalesce({column}_rare_nunique, 0)"
                )
            feature_exprs[f"{column}_nunique"] = distinct_count
            feature_exprs[f"{column}_mode"] = (
                f"coalesce({sort_key}.item, {sql_text.text(MISSING)})"
            )
        return sql_text.columns(feature_exprs)

    def _sql(self, column: str) -> list[str]:
        # Sort so ties resolve to the smallest item. SQL lists cannot be empty; any placeholder works.
        return [sql_text.text(item) for item in sorted(self.items[column]) or [MISSING]]


def with_rare_item_stats(
    item_counts: DataFrame, uses: str, is_new: str = "true"
) -> DataFrame:
    """Add a mode sort key and a distinct count increment to each row of ``rare_items`` counts.

    An item increments the distinct count only where the SQL condition ``is_new`` is true.
    """
    stat_exprs = {}
    for column_index, column in enumerate(CATEGORICAL_COLUMNS):
        matches_column = f"habit_no = {column_index}"
        stat_exprs[f"{column}_rare_standing"] = (
            f"IF({matches_column}, {_mode_sort_key(uses, 'item')}, NULL)"
        )
        stat_exprs[f"{column}_rare_nunique"] = (
            f"IF({matches_column} AND {is_new}, 1L, 0L)"
        )
    return item_counts.select("*", *sql_text.columns(stat_exprs))


def rare_item_aggregates() -> list[Column]:
    """Return the aggregates that reduce ``with_rare_item_stats`` output to one row per customer."""
    agg_exprs = {}
    for column in CATEGORICAL_COLUMNS:
        agg_exprs[f"{column}_rare_standing"] = f"min({column}_rare_standing)"
        agg_exprs[f"{column}_rare_nunique"] = f"sum({column}_rare_nunique)"
    return sql_text.columns(agg_exprs)


def _mode_sort_key(uses: str, item: str) -> str:
    """Build a sort key whose minimum is the mode: count descending, then item ascending."""
    return f"named_struct('rank', -{uses}, 'item', {item})"
