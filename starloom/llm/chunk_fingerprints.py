"""Text fingerprints based on content-defined chunking, robust to insertions and deletions.

A rolling gear hash over the last 16 bytes determines chunk boundaries, so an edit only shifts nearby boundaries.
Chunking is normalised as in FastCDC (Xia et al., 2016): the boundary condition is stricter before the target size
and looser after it, which reduces the variance in chunk size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.batches import per_text, to_utf8_buffer

TARGET_CHUNK_BYTES = 32
LENGTH_BITS = 16
WINDOW_BYTES = 16
GEAR_TABLE = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)


def chunk_fingerprint(
    text: Column | str = "text", normal_bytes: int = TARGET_CHUNK_BYTES
) -> Column:
    """Return a text's sorted set of chunks, each packed into a bigint as a 48-bit hash and a 16-bit UTF-8 byte length.

    Chunk sizes range from 0.5x to 4x `normal_bytes`, though the last may be shorter. Null or empty text has no chunks.
    """
    if normal_bytes.bit_count() != 1 or not 8 <= normal_bytes <= 8192:
        raise ValueError("normal_bytes must be a power of two from 8 to 8192")
    return per_text(partial(_compute_fingerprints, normal_bytes), "array<bigint>", text)


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Compute the byte-weighted fraction (0 to 1) of the chunks in `fingerprint` that also appear in `other`.

    Repeated chunks count once. An empty text scores 1 against another empty text and 0 against anything else.
    """
    ratio = F.try_divide(
        _total_chunk_bytes(F.array_intersect(fingerprint, other)),
        _total_chunk_bytes(fingerprint),
    )
    return F.coalesce(ratio, (F.size(other) == 0).cast("double"))


def _total_chunk_bytes(chunks: Column | str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND((1 << LENGTH_BITS) - 1)
    )


def _compute_fingerprints(normal_bytes: int, texts: pa.Array) -> pa.Array:
    data, bounds = to_utf8_buffer(texts)
    hashes = _compute_gear_hashes(data)
    bits = normal_bytes.bit_length() - 1
    # A hash whose window overlaps the previous text must not trigger a chunk boundary.
    for offset in range(WINDOW_BYTES - 1):
        hashes[bounds[bounds + offset < len(data)] + offset] = np.iinfo(
            hashes.dtype
        ).max
    strict, loose = (
        (hashes < 1 << (WINDOW_BYTES - zero_bits)).tobytes()
        for zero_bits in (bits + 1, bits - 2)
    )
    content = data.tobytes()
    digest = xxhash.xxh64_intdigest

    def hash_chunks(start: int, stop: int) -> Iterator[int]:
        while start < stop:
            max_end = start + 4 * normal_bytes
            end = (
                strict.find(1, start + normal_bytes // 2 - 1, start + normal_bytes) + 1
            )
            end = min(
                end or loose.find(1, start + normal_bytes, max_end) + 1 or max_end, stop
            )
            yield digest(content[start:end]) >> LENGTH_BITS << LENGTH_BITS | (
                end - start
            )
            start = end

    sets = [
        np.unique(np.fromiter(hash_chunks(*span), np.uint64).view(np.int64))
        for span in pairwise(bounds.tolist())
    ]
    return pa.array(sets, pa.list_(pa.int64()))


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute hash = (hash << 1) + GEAR_TABLE[byte] at every position, vectorized by doubling the window each pass."""
    hashes, window = GEAR_TABLE[data], 1
    while window < WINDOW_BYTES:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes
