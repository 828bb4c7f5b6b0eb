"""Scoring words by a letter model whose probabilities lie in arrays, looked up by hash.

A task that judges documents sees far more different words than a dictionary of scores
could remember.  Here the letters of many words are looked up together, and the
model takes a few dozen bytes per context instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Odd numbers that spread sums of letters over 64 bits: one for each place from the end, and one for all.
WEIGHTS = np.cumprod(np.full(32, 0x9E3779B97F4A7C15, np.uint64))
SPREAD = np.uint64(0xD6E8FEB86659FD93)

# Words whose letters are looked up in one go.
SCORED_WORDS = 1 << 14


def codepoints(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


class HashedValues:
    """Numbers by 64-bit key, for many keys at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        mixed = self._mixed(keys)
        order = np.argsort(mixed)
        self._shift = np.uint64(64 - max(1, len(keys).bit_length()))
        self._keys = np.r_[mixed[order], np.uint64(2**64 - 1)]
        self._values = np.r_[values[order], np.nan]
        self._starts = np.searchsorted(
            self._keys[:-1] >> self._shift, np.arange(1 << 64 - int(self._shift), dtype=np.uint64))

    @staticmethod
    def _mixed(keys: np.ndarray) -> np.ndarray:
        return (keys ^ keys >> np.uint64(32)) * SPREAD

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or nan."""
        wanted = self._mixed(keys)
        at = self._starts[wanted >> self._shift]
        behind = np.flatnonzero(self._keys[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self._keys[at[behind]] < wanted[behind]]
        return np.where(self._keys[at] == wanted, self._values[at], np.nan)


class LetterModel:
    """Log10 probabilities of words, from those of letters after up to ``most`` letters.

    ``letters`` maps a context and its letter, written as one string, to a probability's
    logarithm, ``rests`` a context to what it leaves to its shorter context.
    """

    def __init__(self, letters: Iterable[str], p: np.ndarray, contexts: Iterable[str], rests: np.ndarray,
                 most: int) -> None:
        self._most = most
        self._letters = HashedValues(self._keys(list(letters)), p)
        self._rests = HashedValues(self._keys(list(contexts)), rests)
        self._unseen = float(p.min(initial=0.0)) - 1

    def _keys(self, strings: list[str]) -> np.ndarray:
        """Hashes of short strings: those of their last letter, last two, and so on, added up."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        letters, keys = codepoints("".join(strings)), np.zeros(len(strings), np.uint64)
        ends = np.cumsum(lengths) - 1
        for back in range(int(lengths.max(initial=0))):
            own = np.flatnonzero(lengths > back)
            keys[own] += (letters[ends[own] - back] + np.uint64(1)) * WEIGHTS[back]
        return keys

    def __call__(self, words: list[str], edge: str) -> np.ndarray:
        """Sums over the letters of each word and the ``edge`` behind it; an edge also precedes it."""
        return np.concatenate([np.zeros(0), *(self._scores(words[at:at + SCORED_WORDS], edge)
                                              for at in range(0, len(words), SCORED_WORDS))])

    def _scores(self, words: list[str], edge: str) -> np.ndarray:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        starts = np.cumsum(lengths) - lengths
        letters = codepoints(edge + (edge + edge).join(words) + edge) + np.uint64(1)
        place = np.arange(len(letters)) - np.repeat(starts, lengths)
        # keys[n] is the hash of the n letters that end at each place
        keys = [np.zeros(len(letters), np.uint64)]
        for n in range(self._most + 1):
            longer = keys[-1].copy()
            longer[n:] += letters[:len(letters) - n] * WEIGHTS[n]
            keys.append(longer)
        total = np.zeros(len(letters))
        open_places = np.flatnonzero(place > 0)
        for n in range(self._most, -1, -1):  # letters of the context
            enough = place[open_places] >= n
            own, waiting = open_places[enough], open_places[~enough]
            p = self._letters(keys[n + 1][own])
            found = ~np.isnan(p)
            total[own[found]] += p[found]
            left = own[~found]
            total[left] += np.nan_to_num(self._rests(keys[n][left - 1]))
            open_places = np.concatenate([waiting, left])
        total[open_places] += self._unseen
        return np.add.reduceat(total, starts)
