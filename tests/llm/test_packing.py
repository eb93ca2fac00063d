import json
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm.packing import (
    LAYOUT_FILE,
    as_matrix,
    best_fit,
    pack_documents,
    write_packed,
)
from demandcast.llm.text_batches import TextBatch
from demandcast.llm.tokenizer import Tokenizer, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_prose,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "'s",
    "'",
    "1",
    "é",
    " ",
    " ",
    "　",
    "\x85",
    "!",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer(vocabulary)


def encode_texts(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(TextBatch.of(pa.array(texts, pa.string())))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_encoding_by_distinct_words_matches_encode_ordinary(tokenizer, texts):
    assert encode_texts(tokenizer, texts) == [
        [*tokenizer.encoding.encode_ordinary(text), 50256] for text in texts
    ]


def test_long_character_runs_round_trip_when_chunked(tokenizer):
    texts = ["a" + "😀é" * 20_000, " " * 70_000]
    assert [
        tokenizer.encoding.decode(token_ids[:-1])
        for token_ids in encode_texts(tokenizer, texts)
    ] == texts


@given(st.lists(st.integers(1, 16), min_size=1))
def test_best_fit_selects_sequence_with_smallest_sufficient_capacity(lengths):
    capacities = []
    for length, sequence_index in zip(lengths, best_fit(lengths, 16)):
        candidates = [capacity for capacity in capacities if capacity >= length]
        if not candidates:
            capacities.append(16)
        assert capacities[sequence_index] == min(candidates, default=16)
        capacities[sequence_index] -= length


def test_written_sequences_contain_each_chunk_exactly_once(
    spark, vocabulary, tokenizer, tmp_path
):
    rows = EDGE_CASE_ROWS + make_document_rows(
        [generate_prose(n, 1 + n % 90) for n in range(400)]
    )
    packed = write_packed(
        create_documents_df(spark, rows), vocabulary, str(tmp_path / "packed"), 128
    ).toArrow()
    layout = json.loads((tmp_path / "packed" / LAYOUT_FILE).read_text())
    input_ids, position_ids = (
        as_matrix(packed[name], layout[name], 128)
        for name in ("input_ids", "position_ids")
    )
    actual_chunks = Counter()
    for i, sequence in enumerate(packed.to_pylist()):
        boundaries = sequence["cu_seqlens"]
        for doc_id, offset, (start, end) in zip(
            sequence["doc_ids"], sequence["doc_offsets"], pairwise(boundaries)
        ):
            actual_chunks[doc_id, offset, tuple(input_ids[i, start:end])] += 1
            assert np.array_equal(position_ids[i, start:end], np.arange(end - start))
        assert (input_ids[i, boundaries[-1] :] == layout["end_id"]).all()
    encoded_docs = zip(rows, encode_texts(tokenizer, [row[1] or "" for row in rows]))
    expected_chunks = (
        (row[0], pos, tuple(tokens[pos : pos + 128]))
        for row, tokens in encoded_docs
        for pos in range(0, len(tokens), 128)
    )
    assert actual_chunks == Counter(expected_chunks)
    assert (
        sum(len(chunk) * count for (*_, chunk), count in actual_chunks.items())
        > 0.99 * input_ids.size
    )


def test_shards_are_independent_of_input_order(spark, vocabulary):
    rows = make_document_rows([generate_prose(n, 40) for n in range(200)])
    packed, packed_reversed = (
        pack_documents(
            create_documents_df(spark, input_rows), vocabulary, 256, 10_000
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(packed) == sorted(packed_reversed)
    assert len({row.shard for row in packed}) > 3 and len(
        {row[:2] for row in packed}
    ) == len(packed)


def test_heavily_duplicated_row_is_distributed_across_shards(spark, vocabulary):
    rows = (
        make_document_rows([generate_prose(n, 40) for n in range(200)])
        + [(7, generate_prose(7, 40), "en", "a")] * 400
    )
    packed = pack_documents(
        create_documents_df(spark, rows), vocabulary, 256, 10_000
    ).collect()
    copies_per_shard = Counter(
        row.shard for row in packed for doc_id in row.doc_ids if doc_id == 7
    )
    assert copies_per_shard.total() == 401 and max(copies_per_shard.values()) < 50
    assert sum(len(row.doc_ids) for row in packed) == 600
