"""Encode texts with a `tokenizers` vocabulary, serialising each token id as a little-endian uint32."""

from __future__ import annotations

import json
import os
import re
from itertools import filterfalse, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.batches import to_utf8_buffer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
REMEMBERED_RUNS = 500_000
MAX_CACHED_RUN_LENGTH = 64
RUNS_PER_CALL = 2_000


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Defaults to the byte-level BPE vocabulary in TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(
        {"description": file.read_text(encoding="utf-8")}
    )


class CachingEncoder:
    """Tokenizer wrapper that caches frequent words. Its ids match the tokenizer's without added special tokens."""

    def __init__(self, description: str) -> None:
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_runs = _encodes_runs_independently(json.loads(description))
        self.known: dict[str, bytes] = {}

    @staticmethod
    def of(vocabulary: Broadcast) -> CachingEncoder:
        """Return this worker's encoder, which is cached in the broadcast value for reuse across tasks."""
        if "encoder" not in vocabulary.value:
            vocabulary.value["encoder"] = CachingEncoder(
                vocabulary.value["description"]
            )
        return vocabulary.value["encoder"]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_runs:
            return [
                ids_to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
                for text in texts.to_pylist()
            ]
        if len(self.known) > REMEMBERED_RUNS:
            # Evict the newest entries, since frequent runs tend to be cached first.
            self.known = dict(islice(self.known.items(), REMEMBERED_RUNS * 3 // 4))
        data, text_offsets = to_utf8_buffer(texts)
        run_offsets = _find_run_boundaries(data, text_offsets)
        runs = pa.LargeStringArray.from_buffers(
            len(run_offsets) - 1, *map(pa.py_buffer, (run_offsets, data))
        ).dictionary_encode()
        distinct = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        uncached = list(filterfalse(self.known.__contains__, distinct))
        for start in range(0, len(uncached), RUNS_PER_CALL):
            self._learn(uncached[start : start + RUNS_PER_CALL])
        ids, id_offsets = to_utf8_buffer(
            pa.array([*map(self.known.get, distinct)], pa.large_binary()).take(
                runs.indices
            )
        )
        for run in [run for run in uncached if len(run) > MAX_CACHED_RUN_LENGTH]:
            del self.known[run]
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(
                id_offsets[np.searchsorted(run_offsets, text_offsets)]
            )
        ]

    def _learn(self, runs: list[str]) -> None:
        encoding = self.tokenizer.encode(
            runs, is_pretokenized=True, add_special_tokens=False
        )
        ids = ids_to_bytes(encoding.ids)
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(runs) + 1))
            * ID_TYPE.itemsize
        )
        self.known.update(
            zip(runs, [ids[start:end] for start, end in pairwise(offsets.tolist())])
        )


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _find_run_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets that byte-level BPE never merges across. Missing one only affects performance.

    Within a text, boundaries fall at the start of whitespace and at a full stop or comma that follows a letter.
    """
    third_last, second_last, last = (np.roll(data, shift) for shift in (3, 2, 1))
    # Non-ASCII whitespace has lead byte C2, E1, E2 or E3. Lead byte C3 means a Latin letter, except U+00D7 and U+00F7.
    after_printable = (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    after_letter = ((last | 0x20) - ord("a") < 26) | (
        (second_last == 0xC3) & ((last | 0x20) != 0xB7)
    )
    is_space, is_punctuation = (
        (data == ord(first)) | (data == ord(second)) for first, second in (" \n", ".,")
    )
    is_boundary = np.append(
        (is_space & after_printable) | (is_punctuation & after_letter), True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encodes_runs_independently(description: dict) -> bool:
    """Return whether a text's ids equal the concatenated ids of its runs, as they do for plain byte-level BPE."""
    pre_tokenizer = description["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    cross_run_tokens = [
        token
        for token in description["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s.,]", token["content"])
    ]
    return (
        is_plain
        and not description["normalizer"]
        and not description["model"].get("dropout")
        and not cross_run_tokens
    )
