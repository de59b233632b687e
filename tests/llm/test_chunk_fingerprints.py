"""Test that chunk fingerprints match a byte-by-byte gear hash reference and are shift-resistant."""

import random

import pytest
import xxhash

from starloom.functions.columns import create_small_df
from starloom.llm.chunk_fingerprints import GEAR_TABLE, chunk_fingerprint, containment
from tests.comparing import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose


def reference_chunks(text, normal_bytes=32):
    data = (text or "").encode()
    chunks = set()
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        size = end - start
        divisor = 2 * normal_bytes if size <= normal_bytes else normal_bytes // 4
        if (
            (
                end >= 16
                and size >= normal_bytes // 2
                and rolling_hash < 2**16 // divisor
            )
            or size == 4 * normal_bytes
            or end == len(data)
        ):
            chunks.add(data[start:end])
            start = end
    return chunks


def containment_scores(spark, pairs):
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(
            containment(chunk_fingerprint("a"), chunk_fingerprint("b"))
        ).collect()
    ]


@pytest.mark.parametrize("normal", [8, 32, 256])
def test_fingerprints_match_reference_chunker(spark, normal):
    def pack_fingerprint(chunk):
        bits = xxhash.xxh64_intdigest(chunk) >> 16 << 16 | len(chunk)
        return bits - (bits >> 63 << 64)

    rows = [*make_edge_case_rows(), (300, "a" * 5000, "s")]
    expected = [
        (doc_id, sorted(map(pack_fingerprint, reference_chunks(text, normal))))
        for doc_id, text, _ in rows
    ]
    assert_rows(
        documents(spark, rows).select("doc_id", chunk_fingerprint(normal_bytes=normal)),
        expected,
    )


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = prose(random.Random(1), 1500)
    other = prose(random.Random(2), 1500)
    half = text[: len(text) // 2]
    pairs = [
        (text, "x" + text),
        (text, other + text + other),
        (text, half),
        (half, text),
        (text, other),
    ]
    expected = [
        sum(map(len, reference_chunks(a) & reference_chunks(b)))
        / sum(map(len, reference_chunks(a)))
        for a, b in pairs
    ]
    assert containment_scores(spark, pairs) == pytest.approx(expected)
    assert expected == pytest.approx([1, 1, 0.5, 1, 0], abs=0.04)


def test_empty_texts_match_only_empty_texts(spark):
    assert containment_scores(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]
    assert containment_scores(spark, []) == []


def test_rejects_non_power_of_two_normal_bytes():
    with pytest.raises(ValueError, match="power of two"):
        chunk_fingerprint(normal_bytes=48)
