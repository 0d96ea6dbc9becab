"""Name normalisation for finding people the exact-match load keeps apart."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _clean_name(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.lower().str.strip().str.replace(r"\s+", " ", regex=True)


def clean_name(col: str | Column) -> Column:
    """Unicode NFC, lower case, trimmed, inner white space runs as one space.

    Spark has no built-in Unicode normalisation, so this runs as an Arrow-batched
    pandas UDF.
    """
    return _clean_name(F.col(col) if isinstance(col, str) else col)


def normal_name(col: str | Column) -> Column:
    """A clean name with 'ё' written as 'е'."""
    return F.replace(clean_name(col), F.lit("ё"), F.lit("е"))
