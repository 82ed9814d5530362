"""Dense and sparse representations of the ``inputs`` feature column.

Dense inputs are an array of doubles. Sparse inputs, produced by a preprocessor with many one-hot
features, are a struct of ``size``, ascending ``indices`` and the corresponding ``values``.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.schema import INPUTS


def build_sparse_inputs(
    size: int, dense_prefix: Column, one_hot_indices: Column
) -> Column:
    """Build ``size`` sparse inputs starting with ``dense_prefix``, with 1 at ``one_hot_indices``."""
    indices = F.concat(F.transform(dense_prefix, lambda _, i: i), one_hot_indices)
    values = F.concat(dense_prefix, F.array_repeat(F.lit(1.0), F.size(one_hot_indices)))
    return F.struct(
        F.lit(size).alias("size"), indices.alias("indices"), values.alias("values")
    )


class InputExpressions:
    """Column expressions over the dense or sparse inputs of ``df``."""

    def __init__(self, df: DataFrame):
        self._is_sparse = isinstance(df.schema[INPUTS].dataType, StructType)

    @property
    def width(self) -> Column:
        """The number of inputs."""
        return F.col(INPUTS)["size"] if self._is_sparse else F.size(INPUTS)

    @property
    def dense(self) -> Column:
        """The inputs as a dense array."""
        if not self._is_sparse:
            return F.col(INPUTS)
        return F.expr(
            f"transform(sequence(0, {INPUTS}.size - 1), place -> {self._sql('place')})"
        )

    @property
    def listed(self) -> tuple[Column, Column]:
        """The sparse ``indices`` and ``values`` arrays. Omitted inputs are 0."""
        if self._is_sparse:
            indices = F.col(INPUTS)["indices"]
            values = F.col(INPUTS)["values"]
        else:
            indices = F.array_compact(
                F.transform(INPUTS, lambda x, i: F.when(x != 0, i))
            )
            values = F.filter(INPUTS, lambda x: x != 0)
        return indices.alias("indices"), values.alias("values")

    @property
    def vector(self) -> Column:
        """The inputs as an MLlib vector, preserving the dense or sparse representation."""
        if not self._is_sparse:
            return array_to_vector(F.col(INPUTS))
        # No built-in function creates a sparse vector, but from_json accepts the VectorUDT layout.
        udt_struct = F.struct(
            F.struct(F.lit(0).alias("type"), f"{INPUTS}.*").alias("vector")
        )
        return F.from_json(
            F.to_json(udt_struct), StructType().add("vector", VectorUDT())
        )["vector"]

    def at(self, index: int) -> Column:
        """Return the input at the zero-based ``index``."""
        return F.expr(self._sql(index))

    def dot(self, weights: Column) -> Column:
        """Return the dot product of the inputs and the ``weights`` array."""
        if self._is_sparse:
            sparse_cols = f"{INPUTS}.indices", f"{INPUTS}.values"
            terms = F.zip_with(*sparse_cols, lambda i, x: x * weights[i])
        else:
            terms = F.zip_with(INPUTS, weights, lambda x, weight: x * weight)
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def _sql(self, index: int | str) -> str:
        if not self._is_sparse:
            return f"coalesce({INPUTS}[{index}], 0D)"
        position_sql = f"int(array_position({INPUTS}.indices, {index})) - 1"
        return f"coalesce(get({INPUTS}.values, {position_sql}), 0D)"
