"""Compile a regular expression to a Boolean query over the trigrams that a match must contain (after Cox, 2012).

A query is a lowercase ASCII trigram, or an AND or OR of subqueries. It never produces false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax

# Subpatterns that exceed these limits are not expanded and are treated as wildcards.
MAX_EXPANSIONS = 64
MAX_CLASS_SIZE = 8
# Nested classes, class intersections and \v have different semantics in Spark and Python regular expressions.
_DIALECT_SPECIFIC_PATTERN = re.compile(r"(?<!\\)\[(?:\\.|[^\]\\])*\[|\\\\\[|&&|\\v")
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_UNKNOWN = (syntax.ANY, None)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for `pattern`, or MATCH_ALL if it requires no trigrams or cannot be analysed."""
    if _DIALECT_SPECIFIC_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _required_trigrams(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _required_trigrams(sequence: Iterable[tuple]) -> Query:
    """Split the pattern into segments with few literal expansions, and require one expansion of each segment."""
    clauses, segment = [], {""}
    for item in _flatten_sequence(sequence):
        expansions = _expand_item(item)
        if expansions and len(segment) * len(expansions) <= MAX_EXPANSIONS:
            segment = {prefix + suffix for prefix in segment for suffix in expansions}
            continue
        clauses.append(_query_for_alternatives(segment))
        segment = expansions or {""}
        if not expansions and item[0] is syntax.BRANCH:
            clauses.append(_any_of(map(_required_trigrams, item[1][1])))
    return _all_of([*clauses, _query_for_alternatives(segment)])


def _flatten_sequence(sequence: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the items of a sequence, inlining groups and unrolling up to three mandatory copies of each repeat."""
    for opcode, value in sequence:
        if opcode is syntax.SUBPATTERN:
            yield from _flatten_sequence(value[-1])
        elif opcode in _REPEAT_OPCODES and value[:2] == (0, 1):
            yield syntax.BRANCH, (None, [value[2], []])
        elif opcode in _REPEAT_OPCODES:
            min_repeats, max_repeats, body = value
            for _ in range(min(min_repeats, 3)):
                yield from _flatten_sequence(body)
            if max_repeats > min(min_repeats, 3):
                yield _UNKNOWN
        else:
            yield opcode, value


def _expand_item(item: tuple) -> set[str] | None:
    """Return all strings that `item` matches, lowercased, or None if there are too many or any is non-ASCII."""
    opcode, value = item
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE:
        return (
            {chr(code).lower() for code in range(value[0], value[1] + 1)}
            if value[1] < 128
            else None
        )
    if opcode is syntax.IN:
        return _bounded_union(map(_expand_item, value), MAX_CLASS_SIZE)
    if opcode is syntax.BRANCH:
        return _bounded_union(map(_expand_sequence, value[1]), MAX_EXPANSIONS)
    return None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for expansions in map(_expand_item, _flatten_sequence(sequence)):
        if not expansions or len(strings) * len(expansions) > MAX_EXPANSIONS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in expansions}
    return strings


def _bounded_union(choices: Iterable[set[str] | None], limit: int) -> set[str] | None:
    choices = list(choices)
    return (
        merged
        if all(choices) and len(merged := set().union(*choices)) <= limit
        else None
    )


def _query_for_alternatives(strings: set[str]) -> Query:
    minimal = [
        string
        for string in strings
        if not any(other in string for other in strings - {string})
    ]
    return _any_of(
        _all_of(string[start : start + 3] for start in range(len(string) - 2))
        for string in minimal
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = {
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    }
    return parts.pop() if len(parts) == 1 else AllOf(frozenset(parts))


def _any_of(queries: Iterable[Query]) -> Query:
    parts = set(queries)
    return (
        MATCH_ALL
        if MATCH_ALL in parts
        else parts.pop() if len(parts) == 1 else AnyOf(frozenset(parts))
    )
