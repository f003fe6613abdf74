"""Text helpers: splitting keys off producer lines and splitting words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_key(col: Column | str, sep: str = ":") -> tuple[Column, Column]:
    """Split text at the **first** ``sep`` into ``(key, value)``.

    Later separators stay in the value.  Text without the separator gives a
    null key and is all value; an empty key stays empty.
    """
    c = F.col(col) if isinstance(col, str) else col
    pos = F.instr(c, sep)
    has_sep = pos > 0
    key = F.when(has_sep, F.substring(c, F.lit(1), pos - 1))
    value = F.when(has_sep, F.substring(c, pos + len(sep), F.length(c))).otherwise(c)
    return key, value


def split_words(col: Column | str, pattern: str = " ") -> Column:
    """Split text on every match of ``pattern`` (a regular expression).

    Empty pieces from leading, trailing or repeated separators are kept, so an
    empty line is one empty word.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, pattern, -1)
