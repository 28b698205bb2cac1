"""Encode texts through a table of the distinct units they are made of.

Tokenizers never merge across certain places, such as a space between words, so
a text's tokens are those of its units in order.  Each distinct unit is encoded
once per worker and looked up after that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np

UNITS_KEPT = 250_000
SLICE_CHARS = 1 << 20


class UnitTable:
    """``encode_units`` turns distinct units into ``(flat values, number by unit)``.

    Once the table holds more than ``limit`` units, only the most used of those
    seen repeatedly stay, at most half of the limit.  That bounds a worker's
    memory without changing any result.
    """

    def __init__(self, split: Callable[[str], list[str]],
                 encode_units: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = UNITS_KEPT):
        self._split, self._encode_units, self._limit = split, encode_units, limit
        self._place: dict[str, int] = {}
        self._values = np.zeros(0, np.int32)
        self._first = np.zeros(1, np.int64)
        self._uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        often = np.flatnonzero(self._uses > 1)
        if len(often) > self._limit // 2:
            often = np.sort(often[np.argsort(-self._uses[often], kind="stable")[:self._limit // 2]])
        units, sizes = list(self._place), np.diff(self._first)
        stay = np.zeros(len(units), bool)
        stay[often] = True
        self._values = self._values[np.repeat(stay, sizes)]
        self._first = np.concatenate(([0], np.cumsum(sizes[often])))
        self._uses = self._uses[often] // 2  # so that units which stop occurring leave in the end
        self._place = {units[i]: at for at, i in enumerate(often.tolist())}

    def _add(self, units: list[str]) -> None:
        values, sizes = self._encode_units(units)
        self._place.update(zip(units, range(len(self._place), len(self._place) + len(units))))
        self._values = np.concatenate((self._values, values.astype(np.int32)))
        self._first = np.concatenate((self._first, self._first[-1] + np.cumsum(sizes)))
        self._uses = np.concatenate((self._uses, np.zeros(len(units), np.int64)))

    def encode(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts in order: all values, and how many belong to each text."""
        at = 0
        while at < len(texts):
            upto, chars = at, 0
            while upto < len(texts) and (upto == at or chars + len(texts[upto]) <= SLICE_CHARS):
                chars += len(texts[upto])
                upto += 1
            by_text = [self._split(text) for text in texts[at:upto]]
            yield self._encode_run(by_text)
            at = upto

    def _encode_run(self, by_text: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._place) > self._limit:
            self._forget()
        units = list(chain.from_iterable(by_text))
        place = np.fromiter(map(self._place.get, units, repeat(-1)), np.int64, len(units))
        new = np.flatnonzero(place < 0)
        if len(new):
            self._add(list(dict.fromkeys(units[i] for i in new)))
            place[new] = [self._place[units[i]] for i in new]
        self._uses += np.bincount(place, minlength=len(self._uses))
        first = self._first[place]
        sizes = self._first[place + 1] - first
        ends = np.concatenate(([0], np.cumsum(sizes)))
        values = self._values[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in by_text]))).astype(np.int64)
        return values, ends[bounds[1:]] - ends[bounds[:-1]]
