"""Scope filters: one detector, a year and later, or an explicit list of years.

Years are turned into date ranges on the snapshot column, so the predicate
is a plain comparison that Parquet can push down (``year(col) >= y`` can't).
``None`` means "no filter"; an empty list selects nothing; values are always
literals, never pasted into SQL text.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_detector_id(detector_id) -> int:
    """Accept an id as an integer or its decimal text; 0 is a valid id."""
    if isinstance(detector_id, bool):
        raise TypeError("detector id must be an integer or decimal text")
    if isinstance(detector_id, int):
        return detector_id
    text = str(detector_id).strip()
    if not text.lstrip("-").isdigit():
        raise ValueError(f"detector id {detector_id!r} is not an integer")
    return int(text)


def since_predicate(version_col: str, since_year: int) -> Column:
    return F.col(version_col) >= F.lit(_dt.date(int(since_year), 1, 1))


def years_predicate(version_col: str, years: Iterable[int]) -> Column:
    """OR of half-open [Jan 1, next Jan 1) ranges, one per distinct year."""
    wanted = sorted({int(y) for y in years})
    if not wanted:
        return F.lit(False)
    pred = None
    for y in wanted:
        term = ((F.col(version_col) >= F.lit(_dt.date(y, 1, 1)))
                & (F.col(version_col) < F.lit(_dt.date(y + 1, 1, 1))))
        pred = term if pred is None else (pred | term)
    return pred


@dataclass(frozen=True)
class Scope:
    """What a history or sync run covers.

    ``years`` follows the job option: an int means that year and every later
    one, a list means exactly those years, None means all years.
    """

    detector_id: int | None = None
    years: int | list[int] | tuple[int, ...] | None = None

    @classmethod
    def of(cls, detector_id=None, years=None) -> "Scope":
        det = None if detector_id is None else parse_detector_id(detector_id)
        if years is not None and not isinstance(years, int):
            years = tuple(int(y) for y in years)
        return cls(det, years)

    @property
    def filters_snapshots(self) -> bool:
        return self.years is not None

    @property
    def is_empty(self) -> bool:
        return isinstance(self.years, tuple) and len(self.years) == 0

    def snapshot_predicate(self, version_col: str = "version") -> Column | None:
        if self.years is None:
            return None
        if isinstance(self.years, int):
            return since_predicate(version_col, self.years)
        return years_predicate(version_col, self.years)


def filter_id(df: DataFrame, detector_id, id_col: str = "id") -> DataFrame:
    """Keep one detector."""
    return df.filter(F.col(id_col) == F.lit(parse_detector_id(detector_id)))


def filter_years_since(df: DataFrame, year: int, version_col: str = "version") -> DataFrame:
    """Keep snapshots of ``year`` and every later year."""
    return df.filter(since_predicate(version_col, year))


def filter_years_in(df: DataFrame, years: Iterable[int], version_col: str = "version") -> DataFrame:
    """Keep snapshots whose calendar year is listed; [] keeps nothing."""
    return df.filter(years_predicate(version_col, years))


def filter_scope(df: DataFrame, scope: Scope, id_col: str = "id",
                 version_col: str | None = "version") -> DataFrame:
    """AND whichever parts of the scope apply to this table."""
    if scope.detector_id is not None:
        df = filter_id(df, scope.detector_id, id_col)
    if version_col is not None:
        pred = scope.snapshot_predicate(version_col)
        if pred is not None:
            df = df.filter(pred)
    return df
