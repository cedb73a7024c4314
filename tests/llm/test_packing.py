import os
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grantlake.llm import queries, tokenizing
from grantlake.llm.packing import (
    best_fit_decreasing,
    pack_sequences,
    assemble_sequences,
)
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import rows

FRAGMENTS = [*"aZΣİß1~'́　\xa0\x1c\x00 \n\r\t𝄞", "'s", "<|endoftext|>", "word"]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_packed(chunks, texts, encode):
    """Assert that texts are chunked at the context length and packed without gaps or overflow."""
    expected = Counter()
    for doc_id, text in texts:
        ids = np.array([*encode(text), 1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk_ids = ids[start : start + 2048]
            expected[
                doc_id, start, len(chunk_ids), zlib.crc32(chunk_ids), len(ids)
            ] += 1
    assert Counter(chunk[:5] for chunk in chunks) == expected
    for _, group in groupby(
        sorted((*chunk[5:7], chunk[2]) for chunk in chunks), lambda x: x[0]
    ):
        _, offsets, lengths = zip(*group)
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 2048


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)))
def test_best_fit_decreasing_matches_linear_search(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if best_load := max((load for load in loads if load + length <= 16), default=0):
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = groupby(best_fit_decreasing(lengths, 16), lambda placement: placement[0])
    assert sorted(
        sum(lengths[item] for *_, item in group) for _, group in bins
    ) == sorted(loads)


def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    encoder = tokenizing.TextEncoder(
        vocabulary.read_text(encoding="utf-8"), by_word=True
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def check(texts):
        actual = encoder.encode([text.encode() for text in texts])
        assert [ids.tolist() for ids in actual] == list(map(plain_ids, texts))

    check()


def test_query_packs_each_token_once_with_low_padding(
    spark, data_dir, table, plain_ids
):
    chunks = rows(queries.packed_pieces(spark, data_dir))
    assert_packed(chunks, rows(table("documents"), "doc_id", "text"), plain_ids)
    assert sum(chunk[2] for chunk in chunks) > 0.99 * 2048 * len(
        {chunk[5] for chunk in chunks}
    )


def test_packs_all_edge_case_rows(odd_documents, plain_ids):
    chunks = rows(queries.pack_documents(odd_documents).drop("ids"))
    assert_packed(chunks, [row[:2] for row in edge_case_rows()], plain_ids)


def test_multi_pool_packing_is_independent_of_input_order(documents, vocabulary):
    texts = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(40)]
    first, second = (
        rows(
            pack_sequences(
                documents(*order), vocabulary, end_id=1, window=64, pool_bytes=2500
            )
        )
        for order in (texts, texts[::-1])
    )
    assert first == second
    assert len({chunk[4:6] for chunk in first}) == len(first)


def test_sequences_are_padded_unless_length_is_power_of_two(frame):
    def to_bytes(*values):
        return np.array(values, "<u4").tobytes()

    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    chunks_df = frame(
        schema,
        (0, 2, 1, to_bytes(3)),
        (0, 0, 2, to_bytes(5, 4)),
        (1, 0, 2, to_bytes(6, 7)),
    )
    assert rows(assemble_sequences(chunks_df, pad_id=9, window=6)) == [
        (0, 3, [0, 2], to_bytes(5, 4, 3, 9, 9, 9)),
        (1, 2, [0], to_bytes(6, 7)),
    ]


def test_empty_input_returns_no_chunks(documents):
    assert queries.pack_documents(documents()).isEmpty()
