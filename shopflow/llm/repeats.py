"""Removal of passages that recur anywhere in a corpus.

A passage recurs if its words, ``window`` of them in a row, also start somewhere
else.  Comparing every window with all others would shuffle the corpus many times
over, so short phrases go first.  Each window names one of its phrases by a rule
that depends on the window's words alone; copies of a window name the same one.

1. Named phrases that occur once are dropped.  Those that recur are sent to the
   shards whose documents hold them.
2. Each shard compiles its phrases into an Aho-Corasick automaton, which finds
   their occurrences in the shard's documents.  The windows around them are the
   only ones that can recur; their hashes are counted over all shards.
3. Hashes that recur go back to their shards, where the covered words are cut.

Words are matched by 64-bit hashes.  A phrase has one letter for each word.  For an automaton
each letter is spelled with three digits, as it searches all branches of a node in turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopflow.llm.common import in_parts, read_corpus, shard_count

WINDOW_WORDS = 35
PHRASE_WORDS = 6
# Letters of phrases: code points from FIRST_LETTER on, below the surrogates.
FIRST_LETTER, LETTERS = 0x100, 55_000
# For automata: DIGITS numbers below DIGIT_BASE make up every letter.
DIGITS, DIGIT_BASE = 3, 40
# An odd number and its inverse modulo 2**64, for hashes that slide along a text.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
LAST = np.uint64((1 << 64) - 1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


class SlidingHash:
    """Hashes of ``width`` consecutive word hashes, for every place in a text."""

    def __init__(self, width: int) -> None:
        self._width = width
        self._up = self._down = np.empty(0, np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        count = len(hashes)
        if count > len(self._up):
            self._up, self._down = _powers(BASE, 2 * count), _powers(UNBASE, 2 * count)
        sums = np.r_[np.uint64(0), np.cumsum(hashes * self._up[:count])]
        found = (sums[self._width:] - sums[:-self._width]) * self._down[:count - self._width + 1]
        return found ^ (found >> np.uint64(29))


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


class KnownHashes:
    """Tells which hashes are among ``keys``: those that share their first bits with none are not searched."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = np.sort(keys)
        # 8 to 16 places for each key
        self._shift = np.uint64(64 - max(len(keys).bit_length() + 3, 4))
        self._taken = np.zeros(1 << 64 - int(self._shift), bool)
        self._taken[keys >> self._shift] = True

    def __len__(self) -> int:
        return len(self._keys)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` has a key, in ascending order."""
        likely = np.flatnonzero(self._taken[hashes >> self._shift])
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return likely[self._keys[at] == wanted]


def _letters(hashes: np.ndarray) -> str:
    letters = hashes % np.uint64(LETTERS) + np.uint64(FIRST_LETTER)
    return letters.astype("<u4").tobytes().decode("utf-32-le")


def spelled(letters: str) -> str:
    """``DIGITS`` characters for each letter; the first one occurs in no other place."""
    rest = np.frombuffer(letters.encode("utf-32-le"), "<u4") - FIRST_LETTER
    digits = np.empty((len(rest), DIGITS), np.uint8)
    for place in range(DIGITS):
        rest, digits[:, place] = np.divmod(rest, DIGIT_BASE)
    digits[:, 0] += DIGIT_BASE
    return digits.tobytes().decode("latin-1")


def _counted(shards: list[int], found: list[list[str]]) -> pa.RecordBatch:
    """Rows of key, shard and count for the keys found in each document."""
    counts: Counter = Counter()
    for shard, keys in zip(shards, found):
        counts.update((key, shard) for key in keys)
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in counts], pa.string()), pa.array([s for _, s in counts], pa.int32()),
         pa.array(list(counts.values()), pa.int64())], ["key", "shard", "n"])


def _recurring(counts: DataFrame) -> DataFrame:
    """Keys that occur more than once in all, for each shard that has them."""
    # dealt out first, as plain rows take less room than partly collected sets
    return (counts.repartition("key").groupBy("key").agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards"))
            .where("n > 1").select("key", F.explode("shards").alias("shard")))


def _with_keys(docs: DataFrame, keys: DataFrame, shards: int) -> DataFrame:
    """The rows of each shard in a row: first its keys, then its documents."""
    key_type, doc_type = (f.schema[c].dataType for f, c in ((keys, "key"), (docs, "doc")))
    rows = keys.select("shard", "key", F.lit(None).cast(doc_type).alias("doc"),
                       F.lit(None).cast("string").alias("text")).unionByName(
        docs.select("shard", F.lit(None).cast(key_type).alias("key"), "doc", "text"))
    return (rows.withColumn("is_doc", F.col("key").isNull()).repartition(shards, "shard")
            .sortWithinPartitions("shard", "is_doc"))


def _in_shards(batches: Iterator[pa.RecordBatch], prepare: Callable) -> Iterator[tuple]:
    """Documents in batches, each with what ``prepare`` made of its shard's keys."""
    at, keys, prepared = None, [], None
    for batch in in_parts(batches):
        shard = batch.column("shard").to_numpy()
        is_doc = batch.column("is_doc").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (is_doc[1:] != is_doc[:-1])) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(shard)]):
            if shard[start] != at:
                at, keys, prepared = shard[start], [], None
            part = batch.slice(start, stop - start)
            if is_doc[start]:
                if prepared is None:
                    prepared, keys = prepare(keys), []
                yield part, prepared
            else:
                keys.append(part.column("key"))


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in texts.cast(pa.binary()):
        yield (text.as_py() or b"").split()


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words occurring more than once.

    Occurrences in the same document count, and all copies are cut, the first
    included.  Windows are judged on the input.  Words are parted by spaces and the
    ASCII controls from tab to carriage return.  Returns one row per row of ``docs``:
    ``doc`` (all its columns), ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces.  A null text has no words.
    """
    phrase = min(PHRASE_WORDS, window)
    phrases = window - phrase + 1  # in a window
    shards = shard_count(docs.sparkSession)
    rows = docs.select(F.struct(*docs.columns).alias("doc"),
                       F.col("text").cast("string").alias("text"),
                       F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)).cast("int").alias("shard"))

    def name_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase_hash = SlidingHash(phrase)
        for batch in in_parts(batches):
            found = []
            for words in _words(batch.column("text")):
                if len(words) < window:
                    found.append([])
                    continue
                hashes = word_hashes(words)
                order = phrase_hash(hashes)
                named = np.zeros(len(order) + phrases - 1, np.uint64)
                named[phrases - 1:len(order)] = sliding(np.minimum, order, phrases)
                letters = _letters(hashes)
                places = np.flatnonzero(sliding(np.maximum, named, phrases) == order)
                found.append([letters[i:i + phrase] for i in places.tolist()])
            yield _counted(batch.column("shard").to_pylist(), found)

    def automaton(keys: list[pa.Array]) -> ahocorasick.Automaton | None:
        machine = ahocorasick.Automaton()
        for chunk in keys:
            digits = spelled("".join(chunk.to_pylist()))
            for start in range(0, len(digits), phrase * DIGITS):
                machine.add_word(digits[start:start + phrase * DIGITS], 1)
        machine.make_automaton()
        return machine if len(machine) else None

    def hash_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase_hash, window_hash = SlidingHash(phrase), SlidingHash(window)
        for batch, machine in _in_shards(batches, automaton):
            found = [np.empty(0, np.uint64)]
            for words in _words(batch.column("text")):
                if machine is None or len(words) < window:
                    continue
                hashes = word_hashes(words)
                ends = [end // DIGITS for end, _ in machine.iter(spelled(_letters(hashes)))]
                if not ends:
                    continue
                order = phrase_hash(hashes)
                recurring = np.full(len(order), LAST)
                places = np.array(ends) - phrase + 1
                recurring[places] = order[places]
                windows = sliding(np.minimum, recurring, phrases) == sliding(
                    np.minimum, order, phrases)
                found.append(window_hash(hashes)[windows])
            keys, counts = np.unique(np.concatenate(found).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.repeat(batch.column("shard").to_numpy()[:1], len(keys))),
                 pa.array(counts)], ["key", "shard", "n"])

    def known_hashes(keys: list[pa.Array]) -> KnownHashes:
        return KnownHashes(pa.chunked_array(keys, pa.int64()).to_numpy().view(np.uint64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_hash = SlidingHash(window)
        for batch, repeated in _in_shards(batches, known_hashes):
            total, removed, kept = [], [], []
            for words in _words(batch.column("doc").field("text")):
                total.append(len(words))
                removed.append(0)
                if len(repeated) and len(words) >= window:
                    starts = repeated.places(window_hash(word_hashes(words)))
                    change = np.zeros(len(words) + 1, np.int64)
                    change[starts] += 1
                    change[starts + window] -= 1
                    covered = np.cumsum(change[:-1]) > 0
                    removed[-1] = int(covered.sum())
                    if removed[-1]:
                        words = [words[i] for i in np.flatnonzero(~covered)]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc", "n_words", "n_removed", "kept"])

    counted = "key {}, shard int, n long"
    named = rows.select("shard", "text").mapInArrow(name_phrases, counted.format("string"))
    slim = rows.withColumn("doc", F.lit(None).cast("int"))
    candidates = _with_keys(slim, _recurring(named), shards).mapInArrow(
        hash_candidates, counted.format("long"))
    result = StructType([rows.schema["doc"], StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept", StringType())])
    # the whole documents hold their texts already
    whole = rows.withColumn("text", F.lit(None).cast("string"))
    return _with_keys(whole, _recurring(candidates), shards).mapInArrow(cut, result)


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with recurring passages cut out of their texts.

    Texts that lose nothing stay as they are; a text that loses all is empty.
    ``n_chars``, if there, is counted anew for the texts that change.
    """
    changed = remove_repeats(docs, window).withColumn("changed", F.expr("n_removed > 0"))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return changed.select(*(
        F.when(F.col("changed"), new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new
        else F.col("doc")[c].alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document once passages of 35 words or more that recur are cut."""
    return remove_repeats(read_corpus(spark, tables_dir).select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
