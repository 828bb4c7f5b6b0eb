"""Stretches of a text that repeat with a fixed period, such as looped phrases and menus.

A run of period ``q`` that holds ``r`` periods or more covers ``r - 1`` neighbouring
points of a grid with step ``q`` at which the word is the same as ``q`` words on.  Few points
of all grids together, whose number is harmonic in the text's length, pass that test.  From
each that does, the run is measured: how far do the words from here and from ``q`` words on agree,
forwards and backwards?

Such common extensions are looked up in an index that sorts only some suffixes of the
text, those at the places of a difference cover.  From any two places, the same few
words lead to two places of the cover; their common extension is the least of those
between neighbours in sorted order, which a sparse table gives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import in_parts

MIN_WORDS = 6
MIN_PERIODS = 4
# Places from 0 to 12 whose differences give every number modulo 13.
COVER = (0, 1, 3, 9)
CYCLE = 13
# Common extensions looked up in one go.
LOOKUP_CHUNK = 1 << 18
RUN = "struct<start:long,length:long,period:long>"


def _steps_to_cover() -> np.ndarray:
    """For two places modulo the cycle, the fewest steps that lead both into the cover."""
    inside = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    return np.array([[next(s for s in range(CYCLE) if inside[a + s] and inside[b + s])
                      for b in range(CYCLE)] for a in range(CYCLE)])


STEPS = _steps_to_cover()
NUMBER_IN_COVER = np.searchsorted(COVER, np.arange(CYCLE))


class CommonExtensions:
    """How far a sequence of numbers from 0 agrees with itself from two different places on."""

    def __init__(self, words: np.ndarray) -> None:
        # closed by numbers that occur nowhere else, so that no two suffixes are equal
        size = (len(words) // CYCLE + 1) * CYCLE
        top = int(words.max(initial=-1)) + 1
        self.words = np.r_[words, top + np.arange(size + CYCLE - len(words))]
        places = (np.arange(0, size, CYCLE)[:, None] + np.array(COVER)).ravel()
        self.ranks = [self._first_ranks(places)]
        while self.ranks[-1].max() + 1 < len(places):
            self.ranks.append(self._doubled(self.ranks[-1], len(COVER) << len(self.ranks) - 1))
        self.least = self._sparse_table(places)

    def _first_ranks(self, places: np.ndarray) -> np.ndarray:
        """Order of the suffixes by as many words as a cycle has, equal ones sharing a rank."""
        base = int(self.words.max()) + 1
        ranks, room = np.zeros(len(places), np.int64), 1
        for step in range(CYCLE):
            if room * base >= 1 << 62:
                ranks = np.unique(ranks, return_inverse=True)[1]
                room = int(ranks.max()) + 1
            ranks, room = ranks * base + self.words[places + step], room * base
        return np.unique(ranks, return_inverse=True)[1]

    @staticmethod
    def _doubled(ranks: np.ndarray, ahead: int) -> np.ndarray:
        """Order by twice as many words: those ranked so far, then those of the suffix after them."""
        after = np.zeros(len(ranks), np.int64)
        after[:-ahead] = ranks[ahead:] + 1
        return np.unique(ranks * (len(ranks) + 1) + after, return_inverse=True)[1]

    def _sparse_table(self, places: np.ndarray) -> list[np.ndarray]:
        """Common extensions of neighbours in sorted order, and the least of 2, 4, 8, ... in a row."""
        order = np.argsort(self.ranks[-1])
        a, b = order[:-1].copy(), order[1:].copy()
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, inside = self.ranks[level], np.maximum(a, b) < len(places)
            same = np.zeros(len(a), bool)
            same[inside] = rank[a[inside]] == rank[b[inside]]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        at = [x // len(COVER) * CYCLE + np.array(COVER)[x % len(COVER)] for x in (a, b)]
        table = [at[0] - places[order[:-1]] + self._agreeing(*at, np.full(len(a), CYCLE))]
        while len(table[-1]) > 1 << len(table) - 1:
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _agreeing(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, one by one, up to ``most``."""
        agree = np.zeros(len(a), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            at = agree[going]
            going = going[self.words[a[going] + at] == self.words[b[going] + at]]
            agree[going] += 1
            going = going[agree[going] < most[going]]
        return agree

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from each place in ``a`` and the one beside it in ``b``, which must differ."""
        steps = STEPS[a % CYCLE, b % CYCLE]
        result = self._agreeing(a, b, steps)
        far = np.flatnonzero(result == steps)
        places = [x[far] + steps[far] for x in (a, b)]
        ranks = [self.ranks[-1][x // CYCLE * len(COVER) + NUMBER_IN_COVER[x % CYCLE]] for x in places]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for n in np.unique(level):
            own = level == n
            result[far[own]] += np.minimum(self.least[n][low[own]], self.least[n][high[own] - (1 << n)])
        return result


def grid_points(words: np.ndarray, period: int, periods: int) -> np.ndarray:
    """Places at every ``(periods - 1) * period`` words that a run of that period may cover."""
    points = words[::period]
    same = points[1:] == points[:-1]
    full = same[:max(0, len(same) - periods + 2)].copy()  # points from which enough in a row are the same
    for step in range(1, periods - 1):
        full &= same[step:step + len(full)]
    near = np.flatnonzero(full)
    # of the points in a row, one has a number that divides by how many they are
    return np.unique(-(-near // (periods - 1))) * (periods - 1) * period


def runs_of_texts(words: np.ndarray, starts: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Runs in texts that follow each other, longest first, each closed by a number of its own.

    Returns rows of start (within ``words``), length and period, in order of start and period.
    """
    lengths = np.diff(np.r_[starts, len(words)]) - 1
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period in range(1, int(lengths.max(initial=0)) // min_periods + 1):
        texts = np.searchsorted(-lengths, -period * min_periods, side="right")  # those long enough
        end = starts[texts] if texts < len(starts) else len(words)
        found = grid_points(words[:end], period, min_periods)
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
    place, period = np.concatenate(places), np.concatenate(periods)
    if not len(place):
        return np.empty((0, 3), np.int64)

    # only texts with such places are indexed
    text = np.searchsorted(starts, place, side="right") - 1
    used = np.unique(text)
    sizes = lengths[used] + 1
    new_starts = np.cumsum(sizes) - sizes
    moved = np.repeat(starts[used] - new_starts, sizes)
    part = words[np.arange(len(moved)) + moved]
    place = place - moved[new_starts[np.searchsorted(used, text)]]
    inside = place + period < len(part)
    place, period = place[inside], period[inside]

    forwards, backwards = CommonExtensions(part), CommonExtensions(part[::-1].copy())
    found = []
    for at in range(0, len(place), LOOKUP_CHUNK):
        a, q = place[at:at + LOOKUP_CHUNK], period[at:at + LOOKUP_CHUNK]
        start = a - backwards(len(part) - a, len(part) - a - q)
        length = a + q + forwards(a, a + q) - start
        good = length >= np.maximum(min_words, min_periods * q)
        found.append(np.unique(np.c_[start, length, q][good], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # a run also shows at multiples of its period: the smallest comes first
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs[:, 0] += moved[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _with_runs(texts: list[bytes | None], min_words: int, min_periods: int) -> Iterator[tuple[list, bytes]]:
    """Runs of each text, and the text without their repetitions."""
    split = [(text or b"").split() for text in texts]
    order = sorted(range(len(split)), key=lambda n: -len(split[n]))
    numbers: defaultdict[bytes | int, int] = defaultdict(count().__next__)
    words = np.fromiter((numbers[w] for n in order for w in (*split[n], n)), np.int64,
                        sum(map(len, split)) + len(split))
    lengths = np.array([len(split[n]) + 1 for n in order])
    starts = np.cumsum(lengths) - lengths
    runs = runs_of_texts(words, starts, min_words, min_periods)
    owners = np.searchsorted(starts, runs[:, 0], side="right") - 1
    found: dict[int, list] = defaultdict(list)
    for owner, (start, length, period) in zip(owners.tolist(), runs.tolist()):
        found[order[owner]].append((start - int(starts[owner]), length, period))
    for n, text in enumerate(split):
        own = found.get(n, [])
        if own:
            drops = np.zeros(len(text) + 1, np.int64)
            for start, length, period in own:
                drops[start + period] += 1
                drops[start + length] -= 1
            text = [text[i] for i in np.flatnonzero(np.cumsum(drops[:-1]) == 0)]
        yield own, b" ".join(text)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Find periodic runs of words in every text, and cut each down to its first period.

    A run is a stretch of words with smallest period ``q``, at least ``min_words`` words
    and ``min_periods`` times ``q`` long, that can be extended to neither side.  Words are
    separated by ASCII white space and compared exactly.

    Returns ``doc_id``, ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``, the words left over joined by single spaces: a word goes if any run holds it
    behind that run's first period.  There is one row per row of ``docs``, repeated ones
    included; null and empty texts have no runs and an empty ``collapsed``.  Other
    columns are not read.
    """
    if min_periods < 2:
        raise ValueError("a run holds at least two periods")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1000):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            runs, kept = zip(*_with_runs(texts, min_words, min_periods))
            found = pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs],
                             pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), found, pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(compute, f"doc_id {id_type}, runs array<{RUN}>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the text left.

    The strongest run holds the most periods (ties: smallest start, then period); its columns are null
    without runs.  ``exponent_milli`` is its number of periods in thousandths, rounded down.
    """
    def strength(run: Column) -> Column:
        # whole periods, then the rest as a fraction, so that long runs compare exactly
        whole = F.floor(run["length"] / run["period"])
        return F.struct(whole.alias("whole"), ((run["length"] % run["period"]) / run["period"]).alias("rest"),
                        (-run["start"]).alias("before"), (-run["period"]).alias("shorter"), run.alias("run"))

    line = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.array_max(F.transform("runs", strength))["run"].alias("best"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
