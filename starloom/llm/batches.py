"""Executor-side text processing: split Arrow batches into size-bounded chunks and tokenize them into NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int | None = None
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about `chunk_bytes` each (default CHUNK_BYTES), to bound task memory."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // (
        chunk_bytes or CHUNK_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    ):
        yield texts.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain their peak memory while idle.
    pa.default_memory_pool().release_unused()


def per_text(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    chunk_bytes: int | None = None,
) -> Column:
    """Apply `func` to a text column in chunks, as an Arrow UDF. Its input is always valid UTF-8 with no nulls."""

    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(process_chunks, return_type)(
        F.make_valid_utf8(text_or_empty(text))
    )


def map_text_chunks(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.RecordBatch],
    schema: str,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Map each chunk of texts to output rows with `func`, such as partial counts for Spark to aggregate."""

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch.column(0), chunk_bytes))

    return docs.select(F.make_valid_utf8(text_or_empty()).alias("text")).mapInArrow(
        process_chunks, schema
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens of a batch of texts, in order. Per-token values are computed once, on `distinct`."""

    distinct: pa.Array
    index: np.ndarray
    owner: np.ndarray
    n_texts: int

    @staticmethod
    def of(texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. For each token, `index` points into `distinct` and `owner` into `texts`."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(non_empty)
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(texts),
        )

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-token `values` for each text, or count its tokens if `values` is omitted."""
        return np.bincount(self.owner, values, minlength=self.n_texts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(strings))


def to_utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the zero-based offsets of their boundaries."""
    _, offset_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `keys` by binary search, returning the indices of the matches in `keys` and in `sorted_keys`."""
    if not len(sorted_keys):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    positions = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    match_indices = np.flatnonzero(sorted_keys[positions] == keys)
    return match_indices, positions[match_indices]
