"""Cutting a corpus into shards of equal bytes that each hold similar documents, by a k-d tree.

Documents are points in the space of their metadata. Every node of the tree is split along its
widest dimension at the median by bytes, until the leaves are single shards. All nodes of a level
are split together, and a median is narrowed down by histograms, so documents are not shuffled to
find it. Equal values are ordered by a hash, which lets a split pass through a hot source.

Only built-in functions are used. Texts are read once, and tables of nodes, at most one row per
shard, are all that is broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

from creditloom.frames import stored
from creditloom.llm.corpus import ID_COL, unique_column_name, text_or_empty
from creditloom.operators.ordering import with_rank_in_class

MAX_SHARDS = 1 << 20

# Equal texts stay together unless they outweigh this share of a shard.
_MAX_GROUP_SHARE = 0.1
# A median is close enough once the documents around it weigh this share of a shard.
_TOLERANCE = 0.001
# A point's position along an axis is its cell and then its tie. The tie is its text's hash, whose
# last bits follow the id in a heavy group: that is split only by a cut that falls right into it.
_CELLS = 1 << 20
_TIEBREAK_BITS = 42
_ID_BITS = 20
_BINS = 1024


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """For every row its ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` in the shard.

    Give either the number of ``shards`` or their ``target_bytes``. A document's size is its text's
    UTF-8 bytes plus one for a separator. ``dimensions`` name metadata columns: numbers and times
    keep their order, other values are ordered by hash, and each is scaled to the same range. Of
    equally wide ones the first is split. Slots count from 0 without gaps. The plan does not depend
    on the order or partitioning of the rows.

    Equal texts share a shard, unless they fill over a tenth of one and straddle a median; rows
    equal in id and text always do. A null text counts as empty, and a null or non-finite dimension
    as lowest. A text is never cut, so with few or huge documents shards are uneven or empty. An
    empty table gives an empty plan.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "Name a dimension, and either the number of shards or their target bytes"
        )
    axes = [f"axis_{no}" for no in range(len(dimensions))]
    rows = docs.select(
        *_identity_columns(),
        F.xxhash64(text_or_empty()).alias("group"),
        *(
            _as_number(F.col(n), docs.schema[n].dataType).alias(a)
            for n, a in zip(dimensions, axes)
        ),
    )
    rows = stored(rows, "shard-rows")
    ranges = (F.struct(F.min(axis), F.max(axis)) for axis in axes)
    total, *ranges = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), *ranges).first()
    shards = max(1, math.ceil(total / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"Expected 1 to {MAX_SHARDS:,} shards")

    # A node is known by the first of its shards.
    points = _points(rows, dict(zip(axes, ranges)), _MAX_GROUP_SHARE * total / shards)
    points = points.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    for _ in range(math.ceil(math.log2(shards))):
        points = _split_nodes(
            stored(points, "shard-points"), axes, _TOLERANCE * total / shards
        )
    leaves = points.select(ID_COL, "size", "text_crc32", "shard", "group")
    ranked = with_rank_in_class(leaves, "shard", "group", ID_COL)
    return ranked.withColumnRenamed("rank", "slot").drop("group")


def write_shards(docs: DataFrame, plan: DataFrame, folder: str) -> None:
    """Write ``docs`` by their ``plan`` to a new ``folder``: a file per shard, in slot order."""
    key = unique_column_name(docs, "key")
    slot = unique_column_name(docs, "slot")
    places = plan.groupBy(F.struct(ID_COL, "size", "text_crc32").alias(key))
    places = places.agg(F.min("shard").alias("shard"), F.min("slot").alias(slot))
    placed = (
        docs.drop("shard")
        .withColumn(key, F.struct(*_identity_columns()))
        .join(places, key)
    )
    in_order = placed.repartition("shard").sortWithinPartitions("shard", slot)
    in_order.drop(key, slot).write.partitionBy("shard").parquet(folder)


def _identity_columns() -> list[Column]:
    size = F.octet_length(text_or_empty()).cast("long") + 1
    return [
        F.col(ID_COL),
        size.alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    ]


def _as_number(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType | TimestampType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.when(value.isNotNull(), F.hash(value.cast("string")).cast("double"))


def _points(
    rows: DataFrame, ranges: dict[str, tuple], max_group_bytes: float
) -> DataFrame:
    """The rows with a cell on each axis and a ``tie``. A light group is a single point."""
    corners = (F.min(axis).alias(f"group_{axis}") for axis in ranges)
    groups = rows.groupBy("group").agg(F.count("*").alias("copies"), *corners)
    groups = stored(groups.filter(F.col("copies") > 1), "equal-texts")
    is_heavy = F.col("copies") * F.col("size") > max_group_bytes
    of_id = F.when(
        is_heavy, F.shiftrightunsigned(F.xxhash64(ID_COL), 64 - _ID_BITS)
    ).otherwise(0)
    tie = F.shiftrightunsigned("group", 64 - _TIEBREAK_BITS).bitwiseXOR(of_id)

    def cell(axis: str, low: float | None, high: float | None) -> Column:
        value = F.coalesce(f"group_{axis}", axis)
        share = F.try_divide(
            value / 2 - F.lit(low) / 2, F.lit(high) / 2 - F.lit(low) / 2
        )
        return F.coalesce(F.floor(share * (_CELLS - 1)), F.lit(0))

    cells = {axis: cell(axis, *extremes) for axis, extremes in ranges.items()}
    points = rows.join(groups, "group", "left").withColumns(cells)
    return points.select(*rows.columns, tie.alias("tie"))


def _split_nodes(points: DataFrame, axes: list[str], tolerance: float) -> DataFrame:
    """Move the points of every node with several ``leaves`` to one of its two children."""
    left_leaves = F.shiftright("leaves", 1)
    widths = F.array(*(F.max(axis) - F.min(axis) for axis in axes))
    nodes = points.filter(F.col("leaves") > 1).groupBy("shard", "leaves")
    nodes = nodes.agg(
        (F.array_position(widths, F.array_max(widths)) - 1).cast("int").alias("widest"),
        F.array(*map(F.min, axes)).alias("lows"),
        F.array(*map(F.max, axes)).alias("highs"),
        (F.sum("size") * (left_leaves / F.col("leaves"))).alias("wanted"),
    )
    widest = F.col("widest")
    nodes = nodes.select(
        "shard",
        "widest",
        "wanted",
        F.shiftleft(F.col("lows")[widest], _TIEBREAK_BITS).alias("low"),
        (F.shiftleft(F.col("highs")[widest] + 1, _TIEBREAK_BITS) - 1).alias("high"),
    )
    position = F.shiftleft(F.array(*axes)[widest], _TIEBREAK_BITS) + F.col("tie")
    cuts = _weighted_medians(points, nodes, position, tolerance)
    goes_left = position < F.col("cut")
    children = {
        "shard": F.col("shard") + F.when(~goes_left, left_leaves).otherwise(0),
        "leaves": F.when(goes_left, left_leaves).otherwise(
            F.col("leaves") - left_leaves
        ),
    }
    moved = points.join(F.broadcast(cuts), "shard", "left").withColumns(children)
    return moved.select(points.columns)


def _weighted_medians(
    points: DataFrame, nodes: DataFrame, position: Column, tolerance: float
) -> DataFrame:
    """For each node the ``cut`` below which its points weigh the ``wanted`` bytes.

    Each pass narrows the range from ``low`` to ``high`` to the bin in which that weight is reached.
    """
    low, high, wanted, weight = (
        F.col(name) for name in ("low", "high", "wanted", "weight")
    )
    bin_width = F.call_function("div", high - low, F.lit(_BINS)) + 1
    below = F.sum(weight).over(Window.partitionBy("shard").orderBy("low")) - weight
    while True:
        inside = points.join(F.broadcast(nodes), "shard").filter(
            position.between(low, high)
        )
        bins = inside.groupBy(
            "shard",
            "widest",
            "wanted",
            F.call_function("div", position - low, bin_width),
        ).agg(
            F.min(position).alias("low"),
            F.max(position).alias("high"),
            F.sum("size").alias("weight"),
        )
        still_wanted = (wanted - below).alias("wanted")
        bins = bins.select("shard", "widest", "low", "high", weight, still_wanted)
        nodes = stored(bins.filter((wanted > 0) & (wanted <= weight)), "shard-nodes")
        if nodes.filter((low < high) & (weight > tolerance)).isEmpty():
            nearer_edge = F.when(2 * wanted < weight, low).otherwise(high + 1)
            return nodes.select("shard", "widest", nearer_edge.alias("cut"))
