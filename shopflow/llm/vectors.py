"""Reading tables of vectors: which rows count, and their components as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with a ``vec_id`` whose ``embedding`` has components, all of them finite.

    Vectors can only be compared at one length.  If a table holds several, the
    commonest counts (of equally common ones the largest) and other rows are left out.
    """
    finite = vectors.where("vec_id is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    lengths = finite.groupBy(F.size("embedding").alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size("embedding") == (commonest["length"] if commonest else 0))


def components(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)
