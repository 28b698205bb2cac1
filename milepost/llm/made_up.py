"""Invented words for training lines and pages."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=8)
def invented_words(letters: str, longest: int, count: int = 4000) -> tuple[str, ...]:
    """``count`` random words of up to ``longest`` letters; the same ones each time."""
    rng = np.random.default_rng(len(letters) * 100 + longest)
    return tuple("".join(rng.choice(list(letters), rng.integers(1, longest + 1))) for _ in range(count))
