"""Tokenization and normalised match keys for free text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, in order. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def name_key(name: Column | str) -> Column:
    """Build a match key from a name's lowercased letters and digits, or null if it has none."""
    return F.nullif(
        F.regexp_replace(F.lower(name), NON_ALPHANUMERIC_PATTERN, ""), F.lit("")
    )


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents and collapse punctuation and whitespace. Return null if the result is empty.

    Spark has no built-in Unicode normalisation, so that step runs in a pandas UDF. Apply this to distinct values.
    """

    @F.pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFKD", value), na_action="ignore"
        )

    unaccented = F.regexp_replace(decompose(name), r"\p{M}+", "")
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(unaccented), NON_ALPHANUMERIC_PATTERN, " ")),
        F.lit(""),
    )
