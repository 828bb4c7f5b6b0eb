"""Packing tokenised documents into fixed-length training sequences.

Minimum bin slack: one sequence at a time is filled as far as any combination of
the remaining pieces can fill it.  Which combination is best depends on the
pieces' lengths alone, and there are at most as many lengths as a sequence has
tokens.  So the driver plans on the number of pieces of each length, and every
combination is used as often as its pieces last; the pieces themselves stay on
the executors, which look their places up in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.common import in_parts, read_corpus, saved

SEQUENCE_TOKENS = 2048
END_ID = 0
# Encoded parts of texts that one Python worker remembers.
MEMO_PARTS = 500_000
MEMO_CHARS = 64
# New parts that are encoded as one text; much longer texts take longer for each part.
JOINED_PARTS = 200
# No token spans the place before a space that a visible character follows.
SPACE = re.compile(r"(?= \S)")
OTHER_SPACE = re.compile(r" (?!\S)")
SPECIAL = re.compile(r"<\|[^\s|]*\|>")

PLAN_SCHEMA = ("length int, first_rank long, last_rank long, uses int, "
               "first_sequence long, first_offset long")


def split_text(text: str) -> list[str]:
    """Parts of a text that are encoded one by one, each without the space before it.

    The first part has no such space and is marked by one: no other part begins with a space.
    """
    if OTHER_SPACE.search(text):
        first, *others = SPACE.split(text)
        return [" " + first, *(part[1:] for part in others)]
    parts = text.split(" ")
    parts[0] = " " + parts[0]
    return parts


class MemoEncoder:
    """Encodes texts to bytes of 32-bit ids, remembering the parts that recur.

    Byte-level BPE encodes words one by one, so their ids can be reused, and the new words of
    many texts are encoded together.  Their tokens are told apart by the bytes they stand for,
    since the tokenizer is faster when it need not keep track of places.  Texts that hold
    strings like special tokens are encoded in one piece.
    """

    def __init__(self, tokenizer: str) -> None:
        # each task has one core
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # a character for each byte
        self._known: dict[str, bytes] = {}

    def forget(self) -> None:
        self._known.clear()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part with its ids, in any order."""
        first = [part for part in parts if part[:1] == " "]
        others = [part for part in parts if part[:1] != " "]
        texts = [part[1:] for part in first]
        texts += [" " + " ".join(others[n:n + JOINED_PARTS]) for n in range(0, len(others), JOINED_PARTS)]
        ids = np.fromiter(chain.from_iterable(self._ids(texts)), "<u4")
        sizes = [len(part.encode()) - 1 for part in first] + [len(part.encode()) + 1 for part in others]
        until, ends = np.cumsum(self._bytes[ids]), np.cumsum(np.array(sizes, np.int64))
        if until[-1:].sum() != ends[-1:].sum():  # the vocabulary lacks some bytes
            each = self._ids([part[1:] for part in first] + [" " + part for part in others])
            yield from zip(first + others, (np.array(found, "<u4").tobytes() for found in each))
            return
        content, start = ids.tobytes(), 0
        for part, end in zip(first + others, (4 * np.searchsorted(until, ends, side="right")).tolist()):
            yield part, content[start:end]
            start = end

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._ids([text])[0], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        if len(self._known) > MEMO_PARTS:
            self.forget()
        special = {n: self._encode_whole(text) for n, text in enumerate(texts) if SPECIAL.search(text)}
        split = [[] if n in special else split_text(text) for n, text in enumerate(texts)]
        new = list(set(chain.from_iterable(split)).difference(self._known))
        self._known.update(self._encode_parts(new))
        encoded = [special[n] if n in special else b"".join(map(self._known.__getitem__, parts))
                   for n, parts in enumerate(split)]
        for part in new:
            if len(part) > MEMO_CHARS:  # too long to recur
                del self._known[part]
        return encoded


@lru_cache(1)
def shared_encoder(tokenizer: str) -> MemoEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return MemoEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with id 0 and cut those longer than ``capacity``.

    Of a cut document the first piece may be shorter, the others are full.  A null
    text counts as empty and gives one piece, the end id.  Returns per piece
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, with
    ``keep_ids``, ``ids``.  ``task`` and ``nth`` number the pieces of a length within
    the task that cut them.  The tokenizer file must be a byte-level BPE; the driver
    reads it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = shared_encoder(tokenizer), np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for part in in_parts(batches):
            rows, ids = [], []
            texts = [text.as_py() or "" for text in part.column("text")]
            for doc, encoded in enumerate(encoder.encode(texts)):
                encoded += end
                total = len(encoded) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)]
                if bounds[-1] != total:
                    bounds.append(total)
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    content = encoded[4 * start:4 * stop]
                    length = stop - start
                    rows.append((doc, piece, start, length, zlib.crc32(content), seen[length]))
                    seen[length] += 1
                    if keep_ids:
                        ids.append(np.frombuffer(content, "<i4"))
            doc, piece, start, length, crc, nth = map(np.array, zip(*rows))
            columns = {
                "doc_id": part.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                "task": pa.array(np.full(len(rows), task), pa.int32()),
                "nth": pa.array(nth, pa.int64())}
            if keep_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)
        encoder.forget()  # the worker may go on with quite different tasks

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, "
                             "ids_crc32 long, task int, nth long"
                             + (", ids array<int>" if keep_ids else ""))


def fullest(counts: list[int], capacity: int) -> dict[int, int]:
    """The longest remaining piece and the pieces that fill its sequence best.

    ``counts[n]`` pieces have length n.  Returns how many of each length to take.
    Bit n of ``reach`` tells whether the lengths tried so far can add up to n.
    """
    longest = next(n for n in range(capacity, 0, -1) if counts[n])
    room, full = capacity - longest, (1 << capacity - longest + 1) - 1
    reach, steps = 1, []
    for n in range(room, 0, -1):
        left, take = min(counts[n] - (n == longest), room // n), 1
        while left > 0:
            take = min(take, left)  # 1, 2, 4, ... pieces make up every number of them
            steps.append((n, take, reach))
            reach |= reach << n * take & full
            left, take = left - take, 2 * take
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for n, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[n] = chosen.get(n, 0) + take
            total -= n * take
    return chosen


def plan_sequences(counts: list[int], capacity: int) -> list[tuple]:
    """Places for pieces of each length, as rows of ``PLAN_SCHEMA``.

    Pieces of a ``length`` are ranked from 0.  Those from ``first_rank`` to
    ``last_rank`` go ``uses`` at a time into sequences from ``first_sequence`` on, one
    after the other from ``first_offset``.
    """
    left, used, sequence, plan = list(counts), [0] * (capacity + 1), 0, []
    while any(left):
        chosen = fullest(left, capacity)
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            plan.append((n, used[n], used[n] + k * times - 1, k, sequence, offset))
            used[n] += k * times
            left[n] -= k * times
            offset += n * k
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces cut by ``token_pieces``.

    ``pieces`` should be stored, since it is read three times.  The plan has a few
    rows for each length at most, whatever the number of pieces.
    """
    spark = pieces.sparkSession
    lengths = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-lengths")
    counts = [0] * (capacity + 1)
    for row in lengths.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    before = lengths.select("length", "task",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.expr("before + nth"))
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), F.expr(
        "length = _length and rank between first_rank and last_rank"))
    return placed.select(
        *(c for c in pieces.columns if c not in ("task", "nth")),
        F.expr("first_sequence + (rank - first_rank) div uses").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % uses * length").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and pack them into as few sequences of ``capacity`` ids as found."""
    return pack(saved(token_pieces(docs, tokenizer_path, capacity, keep_ids), "pieces"), capacity)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack_documents(read_corpus(spark, tables_dir), tokenizer_path or default_tokenizer())
