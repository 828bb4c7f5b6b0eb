"""Short codes for vectors, from codebooks learnt in exact integer arithmetic.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry in a codebook of its own (product quantisation).  Components are integers, and
every distance, sum and mean is exact, so the codes do not depend on how the rows are
split among tasks or in which order they are added up.

Distances come from matrix products.  Only floating-point products are fast, so
integers are broken into limbs short enough for a double to hold each sum of products
exactly; the sums of the limbs are then put together as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import broadcast_if_small, read_corpus, saved
from shopflow.llm.vectors import components, usable_vectors

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Rows whose distances to all entries are held at once.
CHUNK_ROWS = 8192
# Up to so many labels, their error sums are sent to every task.
BROADCAST_LABELS = 100_000


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of two integer matrices, exactly, by floating-point products of limbs.

    The result must fit 64 bits, and a product of ``b`` with single bits 53 bits.
    """
    largest = int(np.abs(b).max(initial=1)) * max(1, a.shape[1])
    limb_bits = 53 - largest.bit_length()  # a sum of products of such limbs stays below 2**53
    if limb_bits < 1:
        raise ValueError("the second matrix is too large for exact products")
    right = b.T.astype(np.float64)
    total, shift, rest = np.zeros((len(a), len(b)), np.int64), 0, a
    while rest.min(initial=0) < -(1 << limb_bits) or rest.max(initial=0) > 1 << limb_bits:
        limb = rest & ((1 << limb_bits) - 1)
        total += (limb.astype(np.float64) @ right).astype(np.int64) << shift
        rest, shift = rest >> limb_bits, shift + limb_bits
    return total + ((rest.astype(np.float64) @ right).astype(np.int64) << shift)


def whole_steps(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components as whole steps of ``1 / scale``, rounded down.

    Steps are held within bounds that keep squared distances below 2**62; at 64
    components that is 2**27 steps to either side.
    """
    bound = int((2**62 / max(1, vectors.shape[1])) ** 0.5) // 2
    return np.clip(np.floor(vectors * scale), -bound, bound).astype(np.int64)


def nearest_entries(steps: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each part, the first of equally near, and its squared distance."""
    parts, _, width = codebooks.shape
    codes = np.empty((len(steps), parts), np.int64)
    distances = np.empty((len(steps), parts), np.int64)
    for part, book in enumerate(codebooks):
        x = steps[:, part * width:(part + 1) * width]
        away = (x * x).sum(axis=1)[:, None] - 2 * exact_products(x, book) + (book * book).sum(axis=1)
        codes[:, part] = away.argmin(axis=1)
        distances[:, part] = away.min(axis=1)
    return codes, distances


def _chunks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), CHUNK_ROWS):
            chunk = batch.slice(start, CHUNK_ROWS)
            yield chunk, whole_steps(components(chunk.column("embedding")), scale)


def _moved(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Codebooks with each entry moved to the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # per part and entry: the sum of each component, then the count
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for _, steps in _chunks(batches, scale):
            codes, _ = nearest_entries(steps, codebooks)
            for part in range(parts):
                x = np.c_[steps[:, part * width:(part + 1) * width], np.ones(len(steps), np.int64)]
                np.add.at(totals[part], codes[:, part], x)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])],
                                         ["place", "total"])

    sums = (vectors.select("embedding").mapInArrow(add_up, "place long, total long")
            .groupBy("place").agg(F.sum("total").alias("total")))
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for place, total in sums.collect():  # at most one row per number in the codebooks
        totals.flat[place] = total
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), codebooks)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks as an integer array by part, entry and place within the part.

    They start as the parts of the vectors with the smallest ids and move ``rounds``
    times to the mean of the parts nearest to them.  ``vectors`` must be usable and cheap to
    read repeatedly.  Fewer vectors than ``entries`` give as many entries, none give an
    empty array.
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = whole_steps(np.array([row["embedding"] for row in first], np.float64), scale)
    width, left = divmod(start.shape[1], parts)
    if left:
        raise ValueError(f"vectors of {start.shape[1]} components do not divide into {parts} parts")
    codebooks = start.reshape(-1, parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks, scale)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error``, the squared distance."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, steps in _chunks(batches, scale):
            codes, distances = nearest_entries(steps, codebooks)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("vec_id"), chunk.column("label"),
                 pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)]),
                 pa.array(distances.sum(axis=1))], ["vec_id", "label", "code", "error"])

    source = vectors.select("vec_id", "label", "embedding")
    types = {name: source.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return source.mapInArrow(
        look_up, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                       rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """Codes of all usable vectors, with their errors.

    Returns one row per usable row of ``vectors`` (``vec_id``, ``embedding``, ``label``):
    ``vec_id``, ``code``, ``error``, ``label_error`` (the errors of all rows with that label
    together, null labels being one label; null if the sum exceeds a long) and
    ``codebooks_sha256``.  Vectors that are null or hold null or non-finite components, and rows
    without an id, are left out; repeated rows are coded alike and count each time.  A table
    without usable vectors gives no rows.  Other columns are not read.
    """
    kept = saved(usable_vectors(vectors).select("vec_id", "label", "embedding"), "vectors")
    codebooks = learn_codebooks(kept, parts, entries, rounds, scale)
    coded = saved(encode(kept, codebooks, scale), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    joined = coded.join(broadcast_if_small(errors, BROADCAST_LABELS),
                        F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error",
                         F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings: 8 parts, 16 entries each, learnt in 6 rounds."""
    return compressed_vectors(read_corpus(spark, tables_dir, "embeddings"))
