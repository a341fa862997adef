"""Utilities for validating, serialising and normalising embedding vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane.llm import arrays
from tallyvane.llm.rows import deduplicate_by_key


def prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return ``id``, ``vector`` and a ``usable`` flag, keeping the greatest vector for each id.

    A row is usable if its id is not null and its vector contains only finite values, not all zero.
    """
    vectors = df.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    # Spark sorts NaN above infinity, so the upper bound rules out both.
    is_usable = F.expr("""id is not null and size(array_compact(vector)) = size(vector)
        and array_min(vector) > double('-inf') and array_max(vector) < double('inf')
        and (array_min(vector) < 0 or array_max(vector) > 0)""")
    vectors = deduplicate_by_key(vectors, F.col("id"), F.col("vector"))
    return vectors.withColumn("usable", is_usable.eqNullSafe(True))


def pack_vector(vector: Column, width: int) -> Column:
    """Encode a vector losslessly as binary, which Spark copies in bulk rather than per element."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        dtype = np.float32 if vectors.type.value_type == pa.float32() else np.float64
        matrix = as_matrix(vectors, width).astype(dtype)
        offsets = width * matrix.itemsize * np.arange(len(matrix) + 1)
        return arrays.from_bytes_and_offsets(matrix.ravel(), offsets)

    return pack(vector)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert list vectors or :func:`pack_vector` output to a zero-padded float64 matrix."""
    if vectors.type in (pa.binary(), pa.large_binary()) and len(vectors):
        data, offsets = arrays.to_bytes_and_offsets(
            pa.chunked_array(vectors).combine_chunks()
        )
        return (
            data.view(f"f{offsets[1] // width}").reshape(-1, width).astype(np.float64)
        )
    matrix = np.zeros((len(vectors), width))
    if len(vectors):
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
