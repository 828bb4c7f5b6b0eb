"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits.  Comparing all of them with each other is out of the
question, so they meet at anchors: the code words of a Hamming code, which lie
so that every bit pattern is within one bit of exactly one of them.

Fingerprints that differ in at most ``max_bits`` bits are cut into blocks few
enough that in some block they differ in at most one bit.  There, one of the two
is within one bit (the covering radius) of its anchor, and so the other within
two (radius plus threshold).  Each fingerprint is therefore copied to every
anchor within two bits, in each block, and compared with what it meets there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import broadcast_if_small, read_corpus, saved
from shopflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints compared with each other in one go; anchors with more are split.
ANCHOR_CHUNK = 4096
# Groups up to this size report each link, larger ones a spanning tree of links.
SMALL_GROUP = 32
BROADCAST_ROWS = 100_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as an unsigned number.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle; a
    null text or one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    count = len(shifted[-1])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                         np.dtype("<u8"), count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts),
                               np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(compute, f"doc_id {id_type}, bits long")


def anchors(bits: Column, max_bits: int = MAX_BITS) -> Column:
    """Every anchor within two bits of a fingerprint, for each block, as one array of longs."""
    blocks = max_bits // 2 + 1
    order = (64 // blocks + 1).bit_length() - 1
    length = (1 << order) - 1  # bits of a block that the code covers
    one = F.lit(1).cast("long")

    def flip(word: Column, place: Column) -> Column:
        return word.bitwiseXOR(F.call_function("shiftleft", one, (place - 1).cast("int")))

    def around(block: int) -> Column:
        word = F.shiftrightunsigned(bits, block * (64 // blocks)).bitwiseAND(
            F.lit((1 << length) - 1))
        # the place (from 1) of the bit that separates the word from its anchor, or 0
        place = F.lit(0)
        for k in range(order):
            mask = sum(1 << (p - 1) for p in range(1, length + 1) if p >> k & 1)
            place = place + F.bit_count(word.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
        nearest = F.when(place == 0, word).otherwise(flip(word, F.greatest(place, F.lit(1))))
        pairs = F.filter(F.sequence(F.lit(1), F.lit(length)),
                         lambda i: (place > 0) & (i < i.bitwiseXOR(place)))
        further = F.transform(pairs, lambda i: flip(flip(word, i), i.bitwiseXOR(place)))
        return F.transform(F.concat(F.array(nearest), further), lambda a: a * blocks + block)

    return F.concat(*(around(block) for block in range(blocks)))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS,
                      chunk: int = ANCHOR_CHUNK) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``bits`` differing in at most ``max_bits`` bits.

    ``prints`` holds distinct fingerprints.  The links join the same fingerprints
    into groups as all close pairs would, but a large group yields a tree, not
    every pair.  An anchor with more than ``chunk`` fingerprints is cut into
    chunks, and each pair of chunks is a group of its own that any task can take.
    """
    copies = prints.select("bits", F.explode(anchors(F.col("bits"), max_bits)).alias("anchor"))
    crowded = saved(copies.groupBy("anchor").count().where(F.col("count") > chunk)
                    .select("anchor", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")),
                    "crowded-anchors")
    own = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    pairs = F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                    lambda other: F.least(own, other) * F.col("chunks") + F.greatest(own, other)))
    met = (copies.join(broadcast_if_small(crowded, BROADCAST_ROWS), "anchor", "left")
           .select("anchor", F.explode(pairs).alias("pair"), "bits")
           .repartition("anchor", "pair").sortWithinPartitions("anchor", "pair", "bits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            columns[2] = columns[2].view(np.uint64)  # bit counts are of absolute values
            if rest is not None:
                columns = [np.concatenate(x) for x in zip(rest, columns)]
            # the last group may go on in the next batch
            last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
            rest = [x[last] for x in columns]
            yield _close(*(x[~last] for x in columns), max_bits)
        if rest is not None:
            yield _close(*rest, max_bits)

    return met.mapInArrow(compare, "a long, b long")


def _close(anchor: np.ndarray, pair: np.ndarray, bits: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of equal ``anchor`` and ``pair``."""
    a, b = [], []
    if len(bits):
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (pair[1:] != pair[:-1])]
        group = np.cumsum(new) - 1
        sizes = np.bincount(group)
        small = sizes[group] <= SMALL_GROUP
        for lag in range(1, min(SMALL_GROUP, int(sizes.max()))):
            near = (group[lag:] == group[:-lag]) & small[lag:]
            near &= np.bitwise_count(bits[lag:] ^ bits[:-lag]) <= max_bits
            a.append(bits[:-lag][near])
            b.append(bits[lag:][near])
        starts = np.flatnonzero(new)
        for g in np.flatnonzero(sizes > SMALL_GROUP):
            for x, y in _tree(bits[starts[g]:starts[g] + sizes[g]], max_bits):
                a.append(x)
                b.append(y)
    empty = [np.empty(0, np.uint64)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(x or empty).view(np.int64)) for x in (a, b)], ["a", "b"])


def _tree(left: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spanning trees of the close fingerprints of one group, found breadth first."""
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                yield np.full(len(reached), at), reached
                waiting.extend(reached)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` that can be reached over
    links between fingerprints differing in at most ``max_bits`` bits.  Equal
    texts share a fingerprint; null and empty texts have fingerprint zero and are
    linked like any other.  Other columns of ``docs`` are not read.
    """
    prints = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("bits", "component_id")
    return prints.join(groups, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat a ``doc_id`` count as copies of one document: one of them
    stays.  Rows without a ``doc_id`` cannot be told apart and all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    # the rows are packed, so that no column of theirs can be mistaken for the number of the copy
    packed = docs.join(kept, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"))
    copy = F.row_number().over(Window.partitionBy("row.doc_id").orderBy("row.text"))
    return packed.withColumn("copy", copy).where("copy = 1").select("row.*").unionByName(
        docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by 3-word shingles and at most 3 differing bits."""
    return near_duplicates(read_corpus(spark, tables_dir))
