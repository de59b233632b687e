"""Parsing for dates, which arrive in dumps as unvalidated strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(col_name: str) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for other formats and invalid calendar dates."""
    raw_date = F.col(col_name)
    return F.when(raw_date.rlike(ISO_DATE_PATTERN), raw_date.try_cast("date"))
