"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage. Uses no Python UDFs.

1. Each text is hashed to a 64-bit key. The leading `global_depth` bits select a directory slot, which points to a
   bucket. A bucket over capacity splits on its next bit, doubling the directory if that exceeds the global depth.
2. Each bucket covers one key range and is assigned to a single task. The task chains texts with the same key and
   compares their bytes, so a hash collision never merges distinct texts.
3. Splitting cannot divide a single key. Hot keys are instead salted across overflow pages, which are assigned to
   tasks separately. Only one representative per distinct text and page is compared across pages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import quoted_col
from starloom.llm.batches import text_or_empty
from starloom.llm.rows import identity
from starloom.operators.joins import broadcast_if_small, skew_join
from starloom.scratch import IterationCheckpoint, materialize, materialize_with_metrics
from starloom.session import task_count, transient_shuffles

ROW_OVERHEAD_BYTES = 64
SMALLEST_BUCKET_BYTES = 64 << 10
LARGEST_BUCKET_BYTES = 64 << 20
BUCKETS_PER_TASK = 4
# A key that exceeds 1 / PAGES_PER_BUCKET of the bucket capacity is split into overflow pages of that size.
PAGES_PER_BUCKET = 4
# Load is aggregated by key prefixes this many bits deeper than the average bucket, which also caps the split depth.
SPARE_BITS = 6

HashFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class HashDirectory:
    """Extendible hash directory mapping each non-empty `slot` to its `bucket`, `local_depth` and per-key `overflow` pages."""

    slots: DataFrame
    global_depth: int
    tasks: int

    @staticmethod
    def grow(entries: DataFrame, bucket_bytes: int | None = None) -> HashDirectory:
        """Build a directory from (`key`, `bytes`) entries, splitting buckets that exceed `bucket_bytes`.

        The default bucket size gives each task a few buckets.
        """
        per_key = entries.groupBy("key").agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
        )
        key_stats, metrics = materialize_with_metrics(
            per_key, total=F.coalesce(F.sum("bytes"), F.lit(0))
        )
        num_tasks = max(
            task_count(entries.sparkSession),
            metrics["total"] // (BUCKETS_PER_TASK * LARGEST_BUCKET_BYTES),
        )
        capacity = bucket_bytes or max(
            metrics["total"] // (BUCKETS_PER_TASK * num_tasks), SMALLEST_BUCKET_BYTES
        )
        # Skip smaller depths, at which every bucket would be over capacity.
        global_depth = max(int(math.log2(max(metrics["total"] / capacity, 1))) - 1, 0)
        max_depth = global_depth + 1 + SPARE_BITS

        page_bytes = math.ceil(capacity / PAGES_PER_BUCKET)
        num_pages = F.least(F.ceil(F.col("bytes") / page_bytes), "rows")
        prefixes = key_stats.groupBy(_key_prefix("key", F.lit(max_depth))).agg(
            F.min("key").alias("key"),
            F.sum(F.least("bytes", F.lit(page_bytes))).alias("load"),
            F.collect_list(
                F.when(num_pages > 1, F.struct("key", num_pages.alias("pages")))
            ).alias("overflow"),
        )
        prefixes = prefixes.select(
            "key", "load", "overflow", F.lit(global_depth).alias("local_depth")
        )
        checkpoint = IterationCheckpoint()
        while global_depth < max_depth:
            over_capacity = (
                F.sum("load").over(Window.partitionBy(_bucket_id())) > capacity
            )
            split_prefixes = prefixes.withColumn(
                "local_depth", F.col("local_depth") + over_capacity.cast("int")
            )
            prefixes = checkpoint.advance(split_prefixes, deepest=F.max("local_depth"))
            if (checkpoint.metrics["deepest"] or 0) <= global_depth:
                break
            global_depth += 1

        slots = prefixes.groupBy(
            _key_prefix("key", F.lit(global_depth)).alias("slot"),
            _bucket_id(),
            "local_depth",
        ).agg(
            F.map_from_entries(F.flatten(F.collect_list("overflow"))).alias("overflow")
        )
        directory = HashDirectory(materialize(slots), global_depth, num_tasks)
        checkpoint.close()
        return directory

    def route(self, entries: DataFrame, spread_by: str) -> DataFrame:
        """Assign each entry a `bucket` and `page` by its `key`, then repartition by the `owner` task.

        Each task owns a contiguous bucket range. Overflow pages are numbered from 1 and go to the subsequent tasks.
        """
        slots = broadcast_if_small(self.slots, 2**self.global_depth)
        bucketed = skew_join(
            entries.withColumn("slot", _key_prefix("key", F.lit(self.global_depth))),
            slots,
            "slot",
        )
        page = F.pmod(F.xxhash64(spread_by), F.try_element_at("overflow", "key")) + 1
        owner_expr = f"int((shiftright(bucket * {self.tasks}, local_depth) + page) % {self.tasks}) AS owner"
        paged = bucketed.withColumn("page", F.coalesce(page, F.lit(0)))
        return paged.selectExpr(
            *entries.columns, "bucket", "page", owner_expr
        ).repartitionById(self.tasks, "owner")


def mark_exact_duplicates(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id",),
    bucket_bytes: int | None = None,
    hash_function: HashFunction = F.xxhash64,
) -> DataFrame:
    """Return `columns` for every document, plus its duplicate group's `keep_id` and `group_size` and a `kept` flag.

    Texts are compared byte for byte, treating null as empty. Exactly one row per group is kept, even among
    identical rows: one with the largest `doc_id`, which is null only if every ID in the group is null.
    """
    marked = _mark_duplicates(docs, columns, bucket_bytes, hash_function)
    result_columns = ["keep_id", "group_size", "kept"]
    return marked.select(
        *_passthrough_columns([name for name in columns if name not in result_columns]),
        *result_columns,
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int | None = None
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all columns unchanged."""
    return (
        _mark_duplicates(docs, docs.columns, bucket_bytes, F.xxhash64)
        .filter("kept")
        .select(_passthrough_columns(docs.columns))
    )


def _mark_duplicates(
    docs: DataFrame,
    columns: Sequence[str],
    bucket_bytes: int | None,
    hash_function: HashFunction,
) -> DataFrame:
    entries = docs.select(
        hash_function(text_or_empty()).alias("key"),
        text_or_empty().cast("binary").alias("content"),
        F.isnull("text").alias("no_text"),
        identity(docs).dropFields("unnamed").alias("rank"),
        F.struct(
            *[
                quoted_col(name)
                for name in dict.fromkeys(["doc_id", *columns])
                if name != "text"
            ]
        ).alias("row"),
    )
    sizes = entries.select(
        "key", (F.octet_length("content") + ROW_OVERHEAD_BYTES).alias("bytes")
    )
    with transient_shuffles(docs.sparkSession):
        chained = _assign_chain_positions(
            HashDirectory.grow(sizes, bucket_bytes).route(entries, spread_by="rank")
        )
        # Store the text in the index only if the caller requested it or it must still be compared across pages.
        needs_content = F.lit("text" in columns) | (
            (F.col("page") > 0) & F.col("is_head")
        )
        index = materialize(
            chained.withColumn("content", F.when(needs_content, F.col("content")))
        )
    non_overflow = index.filter("page = 0").withColumn("winner", F.col("head"))
    return non_overflow.unionByName(
        _resolve_overflow_duplicates(index.filter("page > 0"))
    ).withColumns(
        {
            "keep_id": F.col("winner.doc_id"),
            "kept": F.col("is_head") & (F.col("head") == F.col("winner")),
        }
    )


def _assign_chain_positions(entries: DataFrame) -> DataFrame:
    """Add each distinct text's position in its key's collision chain (`link`), top-ranked row (`head`) and row count."""
    key_window = Window.partitionBy("owner", "page", "key")
    content_window = Window.partitionBy("owner", "page", "key", "content").orderBy(
        F.desc("rank")
    )
    full_content_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.withColumns(
        {
            "head": F.first("rank").over(full_content_window),
            "is_head": F.row_number().over(content_window) == 1,
            "group_size": F.count("*").over(full_content_window),
        }
    ).withColumn("link", F.dense_rank().over(key_window.orderBy("content")))


def _resolve_overflow_duplicates(overflow_entries: DataFrame) -> DataFrame:
    """Compute each text's `winner` and `group_size` across all overflow pages and join them back to the entries."""
    join_keys = ["key", "page", "link"]
    heads = overflow_entries.filter("is_head").select(
        *join_keys, "content", "head", "group_size"
    )
    groups = heads.groupBy("key", "content").agg(
        F.max("head").alias("winner"), F.sum("group_size").alias("group_size")
    )
    resolved = skew_join(
        heads.select(*join_keys, "content"), groups, ["key", "content"]
    ).drop("content")
    return skew_join(overflow_entries.drop("group_size"), resolved, join_keys)


def _passthrough_columns(columns: Sequence[str]) -> list[Column]:
    text = F.when(~F.col("no_text"), F.col("content").cast("string"))
    return [
        (text if name == "text" else F.col("row")[name]).alias(name) for name in columns
    ]


def _key_prefix(key: str, depth: Column) -> Column:
    """Return the leading `depth` bits of a key. Uses two shifts because a single shift by 64 is a no-op."""
    return F.call_function(
        "shiftrightunsigned", F.shiftrightunsigned(key, 1), 63 - depth
    )


def _bucket_id() -> Column:
    """Return the bucket ID for `key`: a sentinel 1 bit followed by the key's leading `local_depth` bits."""
    sentinel_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("local_depth")
    )
    return (sentinel_bit + _key_prefix("key", F.col("local_depth"))).alias("bucket")
