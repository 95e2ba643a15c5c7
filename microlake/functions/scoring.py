"""Answer-sheet scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def answer_match_count(answers: Column | str, key: Column | str) -> Column:
    """Positions 1..min(len) where the answer equals the key, as ``int``.

    NULL if either is NULL, 0 if either is empty. Comparison is exact; blank marks are ordinary
    characters. Runs as a native higher-order expression, not a Python UDF.
    """
    a = F.col(answers) if isinstance(answers, str) else answers
    k = F.col(key) if isinstance(key, str) else key
    hits = F.zip_with(F.split(a, ""), F.split(k, ""), lambda x, y: (x == y) & x.isNotNull())
    count = F.size(F.filter(hits, lambda h: h)).cast("int")
    return (
        F.when(a.isNull() | k.isNull(), F.lit(None).cast("int"))
        .when((F.length(a) == 0) | (F.length(k) == 0), F.lit(0))
        .otherwise(count)
    )
