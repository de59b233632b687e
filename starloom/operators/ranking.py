"""Top-n selections. Each task keeps only its own first rows before anything is shuffled.

An `order` lists column names, with a minus for descending, such as ["-avg_rating", "user_id"]. Nulls come last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import quoted
from starloom.session import task_count

POSITIONS_PER_BLOCK = 10_000


def take_ordered(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first `n` rows, without sorting the rest."""
    return rows.orderBy(
        [
            F.desc(name[1:]) if name[0] == "-" else F.asc_nulls_last(name)
            for name in order
        ]
    ).limit(n)


def top_n(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first `n` rows, with their `rank` from 1 as first column. Only those `n` are gathered to be numbered."""
    in_order = f"array_sort(collect_list(struct(*)), (a, b) -> CASE {' '.join(map(_comparator_clause, order))} ELSE 0 END)"
    return (
        take_ordered(rows, order, n)
        .selectExpr(f"posexplode({in_order})")
        .selectExpr("pos + 1 AS rank", "col.*")
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """The first `n` rows of each group, with their rank from 1. Null is a group like any other."""
    return rows.selectExpr("*", f"{row_number_sql(group, order)} AS {rank}").filter(
        f"{rank} <= {n}"
    )


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The first row of each group."""
    return top_n_per_group(rows, group, order, 1, rank="__rank").drop("__rank")


def explode_positions(rows: DataFrame, last_place: str) -> DataFrame:
    """Each row once for every `place` from 1 to its `last_place`, to join it with the head of a ranked list.

    A long run of places is cut into blocks that are spread over the tasks.
    """
    blocks = rows.selectExpr(
        "*", f"explode(sequence(1L, {last_place}, {POSITIONS_PER_BLOCK})) AS __first"
    )
    places = f"explode(sequence(__first, least(__first + {POSITIONS_PER_BLOCK - 1}, {last_place}))) AS place"
    spread = blocks.repartition(task_count(rows.sparkSession), *blocks.columns)
    return spread.selectExpr("*", places).drop("__first", last_place)


def row_number_sql(group: Sequence[str], order: Sequence[str]) -> str:
    """The SQL for a row's number from 1 in its group. Only with an upper bound on it is a hot group cut early."""
    terms = [
        f"{quoted(name[1:])} DESC" if name[0] == "-" else f"{quoted(name)} NULLS LAST"
        for name in order
    ]
    return f"row_number() OVER (PARTITION BY {', '.join(map(quoted, group))} ORDER BY {', '.join(terms)})"


def _comparator_clause(name: str) -> str:
    a, b = (f"{row}.{quoted(name.removeprefix('-'))}" for row in "ab")
    return f"WHEN NOT {a} <=> {b} THEN IF({b} IS NULL OR {a} {'>' if name[0] == '-' else '<'} {b}, -1, 1)"
