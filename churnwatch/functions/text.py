"""Small text helpers.

``clean_completion`` runs per row inside the model step only; everything else
is a built-in column expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FENCE = re.compile(r"^```[A-Za-z0-9_-]*\s*\n?|\n?\s*```$")
_QUOTES = "\"'“”‘’`"


def clean_completion(text: str | None) -> str | None:
    """Strip surrounding white space, code fences and quotes from model output."""
    if text is None:
        return None
    out = text.strip()
    previous = None
    while out != previous:
        previous = out
        out = _FENCE.sub("", out).strip()
        if len(out) >= 2 and out[0] in _QUOTES and out[-1] in _QUOTES:
            out = out[1:-1].strip()
    return out


def cut(col: str | Column, length: int) -> Column:
    """The first ``length`` characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, length)


def blank_if_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))
