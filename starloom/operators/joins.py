"""Join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Build an inner, left, semi or anti equi-join whose skewed partitions Spark can always split.

    Spark broadcasts `right` if it is small enough. Otherwise adaptive query execution (AQE) splits a skewed partition
    into multiple tasks, but only if both inputs come directly from the join's own shuffle and no downstream operator
    relies on its partitioning. An input that was just grouped or deduplicated by the join key, as every lookup
    table here is, silently disables the split. Joining on `least(key, key)` meets both conditions: it equals the
    key, but no other operator is partitioned by it. It also prevents Spark from inferring null filters on the key,
    so these are added explicitly to drop rows that cannot match before the shuffle.
    """
    key_aliases = {
        key: f"__joined_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    template = "least(`{0}`, `{0}`) = least(`{1}`, `{1}`) AND `{0}` IS NOT NULL AND `{1}` IS NOT NULL"
    join_condition = " AND ".join(
        template.format(key, alias) for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most MAX_BROADCAST_ROWS rows; leave larger ones to shuffle."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df
