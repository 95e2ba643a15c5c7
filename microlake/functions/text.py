"""Accent and case folding of names.

``fold(x)`` is Unicode NFKD decomposition with combining marks removed, then upper case; no
trimming, and NULL stays NULL. Spark has no NFKD function, so the native version is a
``translate`` table plus a few ``replace`` calls for characters that expand to several, both
generated at import time from :mod:`unicodedata` over the Latin blocks. That is exact for
Latin-1 and Latin Extended-A text (everything an ISO-8859-1 file can hold, and more); in other
blocks the decomposition is the same but upper-casing follows the JVM's Unicode tables, which
can trail Python's by a version. :func:`fold_accents_exact` is an
Arrow-batched pandas UDF for arbitrary Unicode.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges folded natively: Latin-1 Supplement, Latin Extended-A and -B, IPA
# extensions, and Latin Extended Additional.
_FOLDED_RANGES = ((0x00A0, 0x02AF), (0x1E00, 0x1EFF))
# Combining diacritical marks, removed when the input is already decomposed.
_COMBINING = "[\u0300-\u036f]"


def _strip(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def _build_tables() -> tuple[str, str, list[tuple[str, str]]]:
    src, dst, expand = [], [], []
    for lo, hi in _FOLDED_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            folded = _strip(ch)
            if folded == ch:
                continue
            if len(folded) == 1:
                src.append(ch)
                dst.append(folded)
            else:
                expand.append((ch, folded))
    return "".join(src), "".join(dst), expand


_SRC, _DST, _EXPAND = _build_tables()


def fold_accents(col: Column | str) -> Column:
    """Native NFKD fold, mark removal and upper case (see module docstring)."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.regexp_replace(c, _COMBINING, "")
    for ch, rep in _EXPAND:
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return F.upper(F.translate(out, _SRC, _DST))


def fold_python(text: str | None) -> str | None:
    """Plain-Python fold, used by the pandas UDF and by tests as the definition."""
    if text is None:
        return None
    return _strip(text).upper()


def fold_accents_exact(col: Column | str) -> Column:
    """Exact fold for any Unicode text through an Arrow-batched pandas UDF (slow path)."""
    import pandas as pd

    @F.pandas_udf("string")
    def _fold(s: pd.Series) -> pd.Series:
        return s.map(fold_python, na_action="ignore")

    return _fold(F.col(col) if isinstance(col, str) else col)
