"""Scan texts for credentials using only DataFrame operations.

A trigram index prefilters the candidate documents for each rule's regex; rules with no required trigram scan all
documents. The result is the same as running every rule on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import let
from starloom.llm.trigram_index import build_trigram_postings, with_candidate_flags
from starloom.llm.trigram_query import build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that must not match the empty string. Capture `group` needs at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "github", r"(?<!\w)(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"(?<!\w)Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_login", r"(?<!\w)[a-z]{2,12}://[^\s:/@]+:[^\s:/@]+@"),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id` and `spans` of (`kind`, `start`, `end`), sorted by start offset, then rule order.

    Each rule yields its leftmost non-overlapping matches; matches that are too short are dropped but still consume
    their text. Offsets are in code points, end-exclusive. Null or empty texts have no spans, and duplicate rows each
    get their own. `postings` may be the precomputed output of `build_trigram_postings` for the same documents.
    """
    postings = build_trigram_postings(docs) if postings is None else postings
    candidates = with_candidate_flags(
        docs, postings, [build_trigram_query(rule.pattern) for rule in rules]
    )
    matches = {
        f"matches_{rule_index}": F.when(
            F.col("candidate")[rule_index],
            F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        )
        for rule_index, rule in enumerate(rules)
    }
    spans_per_rule = [
        _match_spans(rule, rule_index, F.col(f"matches_{rule_index}"))
        for rule_index, rule in enumerate(rules)
    ]
    sorted_spans = F.sort_array(F.concat(*spans_per_rule))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return candidates.withColumns(matches).select("doc_id", spans.alias("spans"))


def _match_spans(rule: SecretRule, rule_index: int, matches: Column) -> Column:
    """Compute the span of each match. Its end offset is the cumulative length of the gaps and matches so far."""
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    end_offsets = _prefix_sums(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
    )

    def build_span(end: Column, match: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        return F.struct(
            start,
            F.lit(rule_index).alias("place"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    spans = F.zip_with(end_offsets, matches, build_span)
    secrets = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
    valid_spans = F.zip_with(
        spans,
        secrets,
        lambda span, secret: F.when(F.length(secret) >= rule.min_length, span),
    )
    return F.when(F.size(matches) > 0, F.array_compact(valid_spans)).otherwise(
        F.array()
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending to an array copies it and a text may have many matches."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))))
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)
