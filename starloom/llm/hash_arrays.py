"""Sums keyed by 64-bit hash, aggregated in Spark and stored as sorted arrays that workers memory-map.

The hash space is range-partitioned into equal shards. Each task pre-aggregates a chunk of texts and sends one
compressed block to each shard, so even a hot key shuffles only one entry per chunk.
"""

from __future__ import annotations

import io
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.filesystem import Location
from starloom.llm.batches import find, map_text_chunks
from starloom.session import task_count, transient_shuffles
from starloom.task_files import require_supported_filesystem, split_uri, task_files

BLOCK_SCHEMA = "shard int, entries int, block binary"
SHARDS_PER_TASK = 4
# Operating systems limit the number of memory mappings per process.
MAPPED_SHARDS = 8192

KeyedSums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShardedHashTable:
    """Lookup table from keys to numeric rows, stored as a directory of shard files.

    Most n-grams occur once and share the same row, `usual`. For these keys a shard stores only the 48 bits after the
    shard prefix: 32 in a sorted array and 16 to confirm a match. The false positive rate for unknown keys is about
    one in a billion, regardless of table size. All other keys are stored in full, sorted, along with their rows.
    """

    folder: str
    shards: int
    usual: np.ndarray
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_mapped": {}}

    def offered(self, spark: SparkSession) -> ShardedHashTable:
        """Make the table available to tasks. Mounted directories are mapped in place; others are copied to each executor."""
        if split_uri(self.folder)[0] != "file":
            spark.sparkContext.addFile(self.folder, recursive=True)
        return self

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the row for each key, or zeros if it is missing. Each distinct key is probed once, in sorted order."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        rows = np.zeros((len(unique_keys), len(self.usual)), self.usual.dtype)
        for shard, span in _split_by_shard(unique_keys, self.shards):
            full_keys, stored_rows, common_prefixes, common_check_bits = self._arrays(
                shard
            )
            prefixes, check_bits = _truncate_keys(unique_keys[span], shard, self.shards)
            found, positions = find(common_prefixes, prefixes)
            rows[span][
                found[common_check_bits[positions] == check_bits[found]]
            ] = self.usual
            found, positions = find(full_keys, unique_keys[span])
            rows[span][found] = stored_rows.take(positions, axis=0)
        return rows.take(inverse, axis=0)

    def _arrays(self, shard: int) -> tuple[np.ndarray, ...]:
        """Memory-map and cache a shard's four arrays. The file header holds the byte sizes of the first three."""
        if shard not in self._mapped:
            if len(self._mapped) >= MAPPED_SHARDS:
                self._mapped.popitem()
            scheme, _, path = split_uri(self.folder)
            local_dir = (
                path if scheme == "file" else SparkFiles.get(path.rpartition("/")[2])
            )
            with pa.memory_map(f"{local_dir}/{_shard_name(shard)}") as file:
                content = np.frombuffer(file.read_buffer(), np.uint8)
            keys, rows, prefixes, check_bits = np.split(
                content[24:], np.cumsum(content[:24].view(np.int64))
            )
            rows = rows.view(self.usual.dtype).reshape(-1, len(self.usual))
            self._mapped[shard] = (
                keys.view(np.uint64),
                rows,
                prefixes.view(np.uint32),
                check_bits.view(np.uint16),
            )
        return self._mapped[shard]


def aggregate_to_shards(
    docs: DataFrame,
    map_texts: Callable[[pa.Array], KeyedSums],
    compute_totals: Callable[[np.ndarray], np.ndarray],
    common_row: np.ndarray,
    output_dir: Location,
    num_shards: int,
) -> tuple[ShardedHashTable, list[float]]:
    """Sum the rows from `map_texts` by key. Return the sharded table and the sum of `compute_totals` over all shards."""
    require_supported_filesystem(output_dir)
    spark = docs.sparkSession
    files = task_files(docs.sparkSession)
    output_dir.make_folder()
    table = ShardedHashTable(output_dir.qualified(), num_shards, common_row)

    def to_blocks(texts: pa.Array) -> pa.RecordBatch:
        keys, rows = _sum_by_key(*map_texts(texts))
        blocks = [
            (shard, len(keys[span]), _encode_block(keys[span], rows[span], common_row))
            for shard, span in _split_by_shard(keys, num_shards)
        ]
        columns = {"shard": pa.int32(), "entries": pa.int32(), "block": pa.binary()}
        return pa.RecordBatch.from_struct_array(pa.array(blocks, pa.struct(columns)))

    def write_shard(blocks: pa.Table) -> pa.Table:
        partial_sums = [
            _decode_block(block["block"], block["entries"], common_row)
            for block in blocks.to_pylist()
        ]
        keys, rows = _sum_by_key(*map(np.concatenate, zip(*partial_sums)))
        shard = blocks["shard"][0].as_py()
        stored_rows = rows.astype(common_row.dtype)
        prefixes, check_bits = _truncate_keys(keys, shard, num_shards)
        can_truncate = (stored_rows == common_row).all(axis=1) & (
            np.diff(prefixes.astype(np.int64), prepend=-1) > 0
        )
        arrays = (
            keys[~can_truncate],
            stored_rows[~can_truncate],
            prefixes[can_truncate],
            check_bits[can_truncate],
        )
        sizes = np.array([array.nbytes for array in arrays[:3]], np.int64)
        content = b"".join(array.tobytes() for array in (sizes, *arrays))
        files.put(f"{table.folder}/{_shard_name(shard)}", io.BytesIO(content))
        shard_totals = compute_totals(rows).astype(np.float64)
        return pa.table({"place": np.arange(len(shard_totals)), "figure": shard_totals})

    empty_block = _encode_block(np.empty(0, np.uint64), common_row[:0], common_row)
    shard_placeholders = spark.range(num_shards).select(
        F.col("id").cast("int"), F.lit(0), F.lit(empty_block)
    )
    blocks = map_text_chunks(docs, to_blocks, BLOCK_SCHEMA).union(shard_placeholders)
    by_shard = blocks.repartition(
        max(task_count(spark), num_shards // SHARDS_PER_TASK), "shard"
    ).groupBy("shard")
    with transient_shuffles(spark):
        totals_df = (
            by_shard.applyInArrow(write_shard, "place bigint, figure double")
            .groupBy("place")
            .sum("figure")
        )
        totals = [total for _, total in sorted(totals_df.collect())]
    return table.offered(spark), totals


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _split_by_shard(
    sorted_keys: np.ndarray, num_shards: int
) -> list[tuple[int, slice]]:
    shard_ids = (
        (sorted_keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).view(np.int64)
    bounds = [*np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(shard_ids)]
    return [
        (int(shard_ids[start]), slice(start, end)) for start, end in pairwise(bounds)
    ]


def _truncate_keys(
    keys: np.ndarray, shard: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit prefix and the next 16 check bits of each key's offset within its shard."""
    first_key = -(-(shard << 32) // num_shards) << 32
    offsets = (keys - np.uint64(first_key)) << np.uint64(num_shards.bit_length() - 1)
    return (offsets >> np.uint64(32)).astype(np.uint32), (
        offsets >> np.uint64(16)
    ).astype(np.uint16)


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> KeyedSums:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.column_stack(
        [np.bincount(inverse, column, len(unique_keys)) for column in rows.T]
    )


def _encode_block(
    sorted_keys: np.ndarray, rows: np.ndarray, common_row: np.ndarray
) -> bytes:
    """Compress keys and rows. Keys are delta-encoded and byte-shuffled so that their zero high bytes compress well."""
    deltas = np.diff(sorted_keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(
        deltas.T.tobytes() + rows.astype(common_row.dtype).tobytes(),
        "zstd",
        asbytes=True,
    )


def _decode_block(block: bytes, num_entries: int, common_row: np.ndarray) -> KeyedSums:
    content = np.frombuffer(
        pa.decompress(
            block, num_entries * (8 + common_row.nbytes), "zstd", asbytes=True
        ),
        np.uint8,
    )
    deltas = np.frombuffer(
        content[: 8 * num_entries].reshape(8, num_entries).T.tobytes(), np.uint64
    )
    return np.cumsum(deltas), content[8 * num_entries :].view(common_row.dtype).reshape(
        num_entries, len(common_row)
    )
