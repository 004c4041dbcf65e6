"""String helpers as column expressions: whitespace stripping, name folding, team text cleanup."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters that decomposition alone would drop, mapped to their usual ASCII spelling:
# o-slash, ae ligatures, sharp s, curly single quotes and the en and em dashes.
FOLD_REPLACEMENTS = (
    ("ø", "o"),
    ("Ø", "O"),
    ("æ", "ae"),
    ("Æ", "AE"),
    ("ß", "ss"),
    ("‘", "'"),
    ("’", "'"),
    ("–", "-"),
    ("—", "-"),
)


# Digits with at most one point, and a sign.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def plain_number(text: Column) -> Column:
    """A plain decimal number, white space around it ignored; null for other texts, such as ``NaN`` or ``12d``."""
    return F.when(strip(text).rlike(PLAIN_NUMBER), strip(text).try_cast("double"))


def fold_text(value: str | None) -> str | None:
    """Fold one name to ASCII: fixed replacements, then NFKD, then drop what is not ASCII."""
    if value is None:
        return None
    for src, dst in FOLD_REPLACEMENTS:
        value = value.replace(src, dst)
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


@pandas_udf(StringType())
def _fold_batch(names: pd.Series) -> pd.Series:
    return names.map(fold_text, na_action="ignore")


def fold_name(col: Column | str) -> Column:
    """Column version of :func:`fold_text`.

    Spark SQL has no Unicode decomposition, so names go to Python in Arrow batches; callers
    fold distinct names where they can and join the result back.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _fold_batch(c)


def without_brackets(col: Column | str) -> Column:
    """Remove every ``(...)`` group, then strip white space."""
    c = F.col(col) if isinstance(col, str) else col
    return strip(F.regexp_replace(c, r"\([^)]*\)", ""))


def without_trailing_score(col: Column | str) -> Column:
    """Strip, then remove a trailing white space plus decimal number such as `` 196.2500``."""
    return F.regexp_replace(strip(col), r"\s+[0-9]+\.[0-9]+$", "")
