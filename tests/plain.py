"""Helpers to compare a table with what plain Python makes of the same rows."""

from __future__ import annotations

import os
from collections import Counter


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def same(df, expected) -> None:
    got, want = Counter(map(tuple, df.collect())), Counter(map(tuple, expected))
    assert got == want, f"unexpected {list((got - want).items())[:3]}, missing {list((want - got).items())[:3]}"


def null_last(values) -> tuple:
    """A sort key: by value, None after all others."""
    return tuple((value is None, 0 if value is None else value) for value in values)
