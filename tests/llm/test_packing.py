"""Tests that sequence packing preserves every token and matches a reference that packs one piece at a time."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import tokens
from starloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from starloom.llm.packing_plan import plan_bins
from starloom.llm.queries import packing_layout
from tests.comparing import assert_rows, sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, get_executed_plan

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u180e\u2003\u3000.,!'é×😀aZ7",
    "  ",
    "'s",
    "'ll",
    " word",
    "<|endoftext|>",
]


def tokenizer(name=tokens.DEFAULT_VOCABULARY):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(rows, capacity):
    encodings = tokenizer().encode_batch(
        [text or "" for _, text, _ in rows], add_special_tokens=False
    )
    for (doc_id, _, _), encoding in zip(rows, encodings):
        ids = [*encoding.ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, struct.pack(
                f"<{end - start}I", *ids[start:end]
            )


def reference_bin_loads(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            loads[-1] += large_lengths.pop(len(candidate_lengths) - 1)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_RUNS", 50)
    reference = tokenizer(name)
    encoder = tokens.CachingEncoder(reference.to_str())
    assert encoder.by_runs == (name == tokens.DEFAULT_VOCABULARY)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokens.ids_to_bytes(reference.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts)) == expected

    assert_token_ids_match()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=70))
def test_plan_from_length_histogram_matches_reference_packing(lengths):
    bins, piece_keys = defaultdict(list), []
    for run in plan_bins(Counter(lengths), 24):
        for index in range(run.pieces):
            start = run.first_offset + index % run.per_bin * run.length
            bins[run.first_bin + index // run.per_bin] += range(
                start, start + run.length
            )
            piece_keys.append((run.length, run.first_piece + index))
    assert sorted(piece_keys) == sorted(
        (length, n) for length, count in Counter(lengths).items() for n in range(count)
    )
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in bins.values()
    )
    assert sorted(map(len, bins.values())) == reference_bin_loads(lengths, 24)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_bins({9: 1}, 8)


def test_pieces_round_trip_through_packed_sequences(spark, many_tasks):
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, make_edge_case_rows()), 128), 128
    )
    expected = list(reference_pieces(make_edge_case_rows(), 128))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            *row[:4],
            bytes(
                sequences[row.sequence_id].ids[
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sorted(row.length for row in sequences.values()) == reference_bin_loads(
        [piece[3] for piece in expected], 128
    )


def test_layout_has_checksums_and_is_independent_of_row_order(spark):
    layout_df = packing_layout(documents(spark, make_edge_case_rows()))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(make_edge_case_rows(), 2048)
    ]
    assert_rows(layout_df.drop("sequence_id", "offset"), expected)
    assert collect_sorted_rows(
        packing_layout(documents(spark, make_edge_case_rows()[::-1]))
    ) == collect_sorted_rows(layout_df)


def test_texts_are_encoded_once(spark):
    assert (
        get_executed_plan(
            split_into_pieces(documents(spark, make_edge_case_rows()))
        ).count("EvalPython")
        == 1
    )
