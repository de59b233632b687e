"""Table definitions for the review dataset: names, keys and the columns that jobs depend on."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """The definition of a logical table. Source data may have undeclared columns, which loads pass through."""

    name: str
    dump_name: str
    key: tuple[str, ...]
    columns: str
    key_is_unique: bool = True
    has_line_no: bool = True

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def dump_columns(self) -> str:
        """The table's DDL schema in a parsed dump, where `line_no` records the write order."""
        return f"line_no bigint, {self.columns}" if self.has_line_no else self.columns

    def file_name(self, prefix: str = "") -> str:
        """Return the name of the table's JSON Lines file."""
        return f"{prefix}{self.name}.json"


BUSINESS = TableSpec(
    "business",
    "businesses",
    ("business_id",),
    "business_id string, name string, neighborhood string, address string, city string, state string, "
    "postal_code string, latitude double, longitude double, stars double, review_count bigint, is_open bigint, "
    "attributes array<string>, categories array<string>, hours array<string>",
)
REVIEW = TableSpec(
    "review",
    "reviews",
    ("review_id",),
    "review_id string, user_id string, business_id string, stars bigint, date string, text string, "
    "useful bigint, funny bigint, cool bigint",
)
USER = TableSpec(
    "user",
    "reviewers",
    ("user_id",),
    "user_id string, name string, member_since string, review_count bigint, average_stars double, fans bigint, "
    "friends array<string>, elite array<string>",
)
# Sentinel value that represents an empty list in a user's `friends` and `elite` columns.
EMPTY_LIST_SENTINEL = "None"
TIP = TableSpec(
    "tip",
    "tips",
    ("user_id", "business_id"),
    "user_id string, business_id string, date string, text string, likes bigint",
)
CHECKIN = TableSpec(
    "checkin",
    "checkins",
    ("business_id",),
    "business_id string, time array<string>",
    key_is_unique=False,
    has_line_no=False,
)

# The five tables in a dump, in sequential load order.
DATASET = (CHECKIN, BUSINESS, REVIEW, TIP, USER)

# Incremental inputs: the business snapshot from the next dump, and the review change feed.
NEXT_BUSINESS = TableSpec(
    "next_business",
    "businesses_next",
    BUSINESS.key,
    f"{BUSINESS.columns}, is_claimed boolean, services struct<delivery: boolean, min_order: double>",
)
REVIEW_CHANGE = TableSpec(
    "review_change",
    "review_feed",
    ("change_id",),
    "change_id bigint, op string, review_id string, user_id string, business_id string, stars bigint, "
    "text string, event_ts timestamp_ntz, received_ts timestamp_ntz",
    has_line_no=False,
)
# Sort key that orders a review's changes from oldest to newest. Null timestamps sort first.
CHANGE_ORDER = ("event_ts", "change_id")

# Moderation decisions. The latest verdict for each review takes precedence.
VERDICT = TableSpec(
    "verdict",
    "review_verdicts",
    REVIEW.key,
    "review_id string, verdict string, date string",
)

# Raw tables for an unparsed dump: one row per archive file, or one row per line.
ARCHIVE = TableSpec(
    "archive",
    "dump_archives",
    ("archive_id",),
    "archive_id bigint, path string, content binary",
    has_line_no=False,
)
STAGED_LINE = TableSpec(
    "staged_line", "staged_lines", ("line_no",), "file_name string, line string"
)
