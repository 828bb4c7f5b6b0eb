"""Document fingerprints that stay alike when a text is edited.

A text is stretched by a walk that all texts share: at each step the walk emits the
current character and moves on to the next one if a random bit for this character and
step says so.  After an insertion or deletion, two walks soon fall into step again, so
few edits mean few differing places in the stretched texts.  The fingerprint samples
those places at a distance that depends on the length, a power of two, so that samples
of texts of different lengths can still be compared.

Similar documents are found by bands, each a few digits drawn from the whole fingerprint.  Texts
that share a band are compared by their whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import hashlib
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import broadcast_if_small, read_corpus, saved, shard_count
from shopflow.llm.components import connected_components

# Samples in the fingerprint of a long text: at least this many, under twice as many.
SAMPLES = 64
# Characters from each sampled place that make up one digit.
SAMPLE_CHARACTERS = 4
# Random bits for each class of characters; they repeat after PERIOD steps.
CLASSES, PERIOD = 64, 1 << 12
# Digits of a band, drawn from the whole fingerprint, and number of bands.  Unlike texts share eight
# digits once in four billion pairs; of pairs with the least likeness, 95 % share one of 16 bands.
BAND_DIGITS, BANDS = 8, 16
MIN_LIKENESS = 0.8
# Fingerprints of a band that are compared in one piece; more are cut into chunks.
BAND_CHUNK = 4096
BROADCAST_ROWS = 100_000


def _strides() -> list[list[int]]:
    """Steps that the walk spends on a character, by its class and the step it starts at."""
    bits = np.random.default_rng(42).integers(0, 2, (CLASSES, PERIOD), dtype=np.int64)
    bits[:, -1] = 1
    table = np.ones_like(bits)
    for step in range(PERIOD - 2, -1, -1):
        table[:, step] = np.where(bits[:, step] == 1, 1, table[:, step + 1] + 1)
    return table.tolist()


STRIDES = _strides()


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def walk(characters: np.ndarray, at: int = 0) -> np.ndarray:
    """The step at which the walk leaves each character."""
    strides, last = STRIDES, PERIOD - 1
    classes = (characters % CLASSES).astype(np.uint8).tobytes()
    return np.array([at := at + strides[c][at & last] for c in classes], np.int64)


def sample(characters: np.ndarray, left: np.ndarray) -> str:
    """Fingerprint of a walked text: two digits for the distance, one for each sample."""
    steps = int(left[-1]) if len(left) else 0
    level = max(0, (steps // SAMPLES).bit_length() - 1)
    places = np.searchsorted(left, np.arange(0, steps, 1 << level), side="right")
    padded = np.r_[characters, np.zeros(SAMPLE_CHARACTERS, np.uint32)].astype(np.uint64)
    mixed = np.zeros(len(places), np.uint64)
    for k in range(SAMPLE_CHARACTERS):
        mixed = (mixed ^ padded[places + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return f"{level:02x}" + "".join(map("0123456789abcdef".__getitem__, (mixed >> np.uint64(20) & np.uint64(15)).tolist()))


def fingerprint(text: str | None) -> str:
    characters = _characters(text or "")
    return sample(characters, walk(characters))


def likeness(a: str, b: str) -> float:
    """Share of samples that agree, from 0 to 1; samples that only one text has disagree."""
    shift = int(a[:2], 16) - int(b[:2], 16)
    x, y = a[2::1 << max(0, -shift)], b[2::1 << max(0, shift)]
    return sum(map(str.__eq__, x, y)) / max(len(x), len(y)) if x or y else 1.0


def digits_of(print_: str) -> np.ndarray:
    """The digits of a fingerprint as numbers, without its distance."""
    letters = np.frombuffer(print_[2:].encode(), np.uint8)
    return np.where(letters < ord("a"), letters - ord("0"), letters - ord("a") + 10).astype(np.uint8)


@cache
def _places(digits: int) -> np.ndarray:
    """For each band its places among so many digits.

    Every band has an order of all places and takes the first ones that exist, so two texts
    of nearly the same length mostly take the same.
    """
    random = np.random.default_rng(7)
    orders = [random.permutation(2 * SAMPLES) for _ in range(BANDS)]
    return np.array([order[order < digits][:BAND_DIGITS] for order in orders])


def bands(print_: str) -> list[int]:
    """Keys of which texts with much the same fingerprint share at least one.

    The distance at which a text is sampled comes first in each key.  Texts that may have
    similar ones of the next distance also have keys for that.
    """
    level, digits = int(print_[:2], 16), digits_of(print_)
    keys = []
    while True:
        own = digits[_places(len(digits))].astype(np.int64)
        value = own @ (1 << 4 * np.arange(own.shape[1]))
        keys += ((level * BANDS + np.arange(BANDS) << 4 * BAND_DIGITS) + value).tolist()
        if len(digits) < 2 * SAMPLES * MIN_LIKENESS:
            return keys
        level, digits = level + 1, digits[::2]


def _linked(level: int, ids: np.ndarray, prints: list[str]) -> Iterator[tuple[int, int]]:
    """Links that connect the similar ones of some fingerprints, found breadth first.

    Two that are both sampled more finely than ``level`` are left to a band of their own level.
    """
    own = np.array([int(p[:2], 16) == level for p in prints])
    digits = [digits_of(p)[::1 if o else 2] for p, o in zip(prints, own)]
    sizes = np.array([len(d) for d in digits])
    table = np.full((len(ids), max(1, sizes.max())), 255, np.uint8)
    for row, some in zip(table, digits):
        row[:len(some)] = some
    left = np.arange(len(ids))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            same = (table[left, :sizes[at]] == table[at, :sizes[at]]).sum(axis=1)
            near = (same >= MIN_LIKENESS * np.maximum(sizes[left], sizes[at])) & (own[left] | own[at])
            for other in left[near].tolist():
                yield int(ids[at]), int(ids[other])
                waiting.append(other)
            left = left[~near]


def similar_groups(prints: DataFrame) -> DataFrame:
    """``fingerprint`` and ``group_id``, for the fingerprints of documents that are like others.

    ``prints`` has ``doc_id`` and ``fingerprint``.  Documents are linked if at least
    ``MIN_LIKENESS`` of their samples agree, and ``group_id`` is the smallest ``doc_id`` that can
    be reached over links.  Rows without a ``doc_id`` are left out; rows that repeat one belong together.

    Equal fingerprints are compared as one.  A band with many fingerprints is cut into chunks, and
    every pair of chunks is compared in a task of its own.
    """
    distinct = saved(prints.where("doc_id is not null").groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")), "distinct-fingerprints")

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [bands(p) for p in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys or [[]]), pa.int64()), pa.array(ids)],
                                             ["band", "id"])

    banded = distinct.select("id", "fingerprint").mapInArrow(band, "band long, id long")
    shared = banded.withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1")
    chunks = F.ceil(F.col("n") / BAND_CHUNK).cast("int")
    own = F.pmod(F.xxhash64("id"), chunks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), chunks - 1), lambda c: F.least(own, c) * chunks + F.greatest(own, c))
    met = saved(shared.select("band", F.explode(pairs).alias("pair"), "id"), "shared-bands").join(
        distinct.select("id", "fingerprint"), "id").select("band", "pair", "id", "fingerprint").repartition(
        "band", "pair").sortWithinPartitions("band", "pair")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts = None, [], []

        def links() -> list[tuple[int, int]]:
            return list(_linked(key[0] // BANDS >> 4 * BAND_DIGITS, np.array(ids), texts)) if len(ids) > 1 else []

        for batch in batches:
            found = []
            for *this, id_, text in zip(*(c.to_pylist() for c in batch.columns)):
                if this != key:
                    found += links()
                    key, ids, texts = this, [], []
                ids.append(id_)
                texts.append(text)
            yield linked(found)
        yield linked(links())

    def linked(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    roots = connected_components(met.mapInArrow(compare, "a long, b long")).withColumnRenamed("node", "id")
    lowest = roots.select("id", "root").unionByName(roots.select(F.col("root").alias("id"), "root").distinct())
    return distinct.join(lowest, "id", "left").where("copies > 1 or root is not null").select(
        "fingerprint", F.coalesce("root", "id").alias("group_id"))


def _compared(doc: tuple, following: tuple) -> tuple:
    """Result for one document, given the next one; both as id, text, characters, walk, print."""
    doc_id, text, characters, left, own = doc
    moved = len(text) // 4
    kept, added = len(text) - moved, following[2][:moved]
    edited = np.r_[characters[:kept], added]
    edited_left = np.r_[left[:kept], walk(added, int(left[kept - 1]) if kept else 0)]
    edited_print = sample(edited, edited_left)
    digest = hashlib.sha256((text[:kept] + following[1][:moved]).encode()).hexdigest()
    return (doc_id, len(text), digest, own, edited_print, likeness(own, edited_print),
            likeness(own, following[4]), bool(set(bands(own)) & set(bands(edited_print))))


COLUMNS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(),
           "fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(),
           "near_next": pa.float64(), "band_shared": pa.bool_()}
SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double, band_shared boolean")


def _prepared(doc_id: int | None, text: str | None) -> tuple:
    characters = _characters(text or "")
    left = walk(characters)
    return doc_id, text or "", characters, left, sample(characters, left)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited texts, and how alike they are.

    The edited text has its last quarter replaced by the start of the next document, in
    order of ``doc_id`` (rows that repeat one in a fixed order); the first document follows the last.  Null texts are
    empty.  ``band_shared`` tells whether a search by bands would find the edited text.

    Documents are range-partitioned once, and each task compares neighbours.  The last
    document of a task meets the first of the next in a second, small step.
    """
    place = ["doc_id", "text_hash"]  # Spark samples these on the driver, so the text is not among them
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias(
        "text_hash")).repartitionByRange(shard_count(docs.sparkSession), *place).sortWithinPartitions(
        *place).select("doc_id", "text")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, before = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc = _prepared(doc_id, text.as_py())
                if before:
                    rows.append(_compared(before, doc))
                first, before = first or doc, doc
            yield found(part, rows)
        if first:
            yield found(part, [], [first[:2], before[:2]])

    def found(part: int, rows: list[tuple], ends: list[tuple] = ()) -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in rows] + [None] * len(ends), kind)
                   for i, kind in enumerate(COLUMNS.values())]
        padding = [None] * len(rows)
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array([part] * (len(rows) + len(ends)), pa.int32()),
             pa.array(padding + ["first", "last"][:len(ends)], pa.string()),
             pa.array(padding + [e[0] for e in ends], pa.int64()),
             pa.array(padding + [e[1] for e in ends], pa.string())],
            [*COLUMNS, "part", "end", "end_id", "end_text"])

    compared = saved(ordered.mapInArrow(
        neighbours, SCHEMA + ", part int, end string, end_id long, end_text string"), "compared")
    parts = [r.part for r in compared.where("end = 'first'").select("part").orderBy("part").collect()]
    if not parts:
        return compared.select(*COLUMNS)
    follows = docs.sparkSession.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    last = compared.where("end = 'last'").select("part", "end_id", "end_text")
    first = compared.where("end = 'first'").select(
        F.col("part").alias("next_part"), F.col("end_id").alias("next_id"), F.col("end_text").alias("next_text"))
    seams = last.join(F.broadcast(follows), "part").join(first, "next_part").select(
        "end_id", "end_text", "next_id", "next_text")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compared(_prepared(a, x), _prepared(b, y))
                    for a, x, b, y in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(COLUMNS.values())],
                list(COLUMNS))

    return compared.where("end is null").select(*COLUMNS).unionByName(seams.mapInArrow(close, SCHEMA))


def with_groups(compared: DataFrame) -> DataFrame:
    """Add ``group_id``, the smallest ``doc_id`` among the documents like this one, itself included."""
    groups = saved(similar_groups(compared.select("doc_id", "fingerprint")), "similar-groups")
    return compared.join(broadcast_if_small(groups, BROADCAST_ROWS), "fingerprint", "left").select(
        *compared.columns, F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("group_id"))


def compared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and the next ones, and groups of similar ones."""
    return with_groups(saved(compare_with_edits(read_corpus(spark, tables_dir)), "compared-documents"))
