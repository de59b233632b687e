"""Pack documents into fixed-capacity training sequences, without splitting any document that fits in one sequence.

    sequences = assemble_sequences(pack_pieces(split_into_pieces(docs)))

The packing plan is computed once for the whole corpus from a histogram of piece lengths (`packing_plan`). Each piece
is then assigned a slot based on its row number among pieces of the same length.
"""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import create_small_df
from starloom.llm.batches import per_text
from starloom.llm.packing_plan import BinAssignment, plan_bins
from starloom.llm.tokens import (
    ID_TYPE,
    CachingEncoder,
    ids_to_bytes,
    broadcast_vocabulary,
)
from starloom.operators.joins import broadcast_if_small, skew_join
from starloom.operators.sequences import with_window_columns, running_count
from starloom.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0


def split_into_pieces(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    vocabulary_path: str | None = None,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize, append `eos_id` and split into rows of `doc_id`, zero-based `piece`, `start`, `length` and `ids`.

    Only documents over `capacity` are split, and only the first piece may be short. A null or empty text yields one
    piece with just the EOS token. Duplicate rows yield duplicate pieces. `vocabulary_path` is a `tokenizers` file.
    """
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    capacity_bytes = capacity * ID_TYPE.itemsize

    def split_ids(ids: bytes) -> list[tuple[int, bytes]]:
        bounds = [
            0,
            *range(
                len(ids) % capacity_bytes or capacity_bytes,
                len(ids) + 1,
                capacity_bytes,
            ),
        ]
        return [
            (start // ID_TYPE.itemsize, ids[start:end])
            for start, end in pairwise(bounds)
        ]

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        eos_bytes = ids_to_bytes([eos_id])
        encoded = CachingEncoder.of(vocabulary_bc).encode(texts)
        piece_type = pa.struct({"start": pa.int64(), "ids": pa.binary()})
        return pa.array(
            [split_ids(ids + eos_bytes) for ids in encoded], pa.list_(piece_type)
        )

    doc_pieces = docs.select(
        "doc_id",
        per_text(tokenize_and_split, "array<struct<start: bigint, ids: binary>>").alias(
            "pieces"
        ),
    )
    # The arrays are never empty, but a non-outer explode would make Spark add a filter that encodes every text twice.
    return doc_pieces.selectExpr("doc_id", "posexplode_outer(pieces)").selectExpr(
        "doc_id",
        "pos AS piece",
        "col.start",
        f"length(col.ids) DIV {ID_TYPE.itemsize} AS length",
        "col.ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`. Sequences are filled contiguously from 0.

    Pieces of equal length are ordered by a hash of their columns, so the assignment is deterministic.
    """
    hashed = materialize(
        pieces.selectExpr(
            "length", "xxhash64(to_json(struct(*))) AS draw", "struct(*) AS row"
        )
    )
    # At most `capacity` distinct lengths are valid, so collecting one more is enough for the planner to reject the input.
    counts = dict(hashed.groupBy("length").count().limit(capacity + 1).collect())
    plan = plan_bins(counts, capacity)
    assignments = create_small_df(
        pieces.sparkSession,
        plan,
        ", ".join(f"{name} bigint" for name in BinAssignment._fields),
    )
    numbered = with_window_columns(hashed, ["length"], ["draw"], number=running_count())
    candidates = skew_join(
        numbered, broadcast_if_small(assignments, len(plan)), "length"
    )
    assigned = candidates.withColumn(
        "place", F.expr("number - 1 - first_piece")
    ).filter("place >= 0 AND place < pieces")
    return assigned.select(
        *[
            F.col("row")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ],
        F.expr("first_bin + place DIV per_bin").alias("sequence_id"),
        F.expr("first_offset + place % per_bin * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, `length` and the pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids",
        "length",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
