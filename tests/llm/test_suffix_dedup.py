import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.llm import queries, suffix_sort
from grantlake.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import rows

BYTES = st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abcabcab"])).map(
    b"".join
)


def reference_span_removal(texts, length):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in texts]

    def hash_substrings(data):
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    counts = Counter(
        hash_value for _, data in encoded for hash_value in hash_substrings(data)
    )
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start, hash_value in enumerate(hash_substrings(data)):
            if counts[hash_value] > 1:
                mask[start : start + length] = b"x" * length
        remaining = np.frombuffer(data, np.uint8)[
            np.frombuffer(mask, np.uint8) == 0
        ].tobytes()
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), remaining


def assert_removal_matches_reference(result_df, texts, length):
    actual = rows(result_df, "doc_id", "n_bytes", "spans", "kept")
    hashable_rows = ((*row[:2], tuple(map(tuple, row[2])), row[3]) for row in actual)
    assert Counter(hashable_rows) == Counter(reference_span_removal(texts, length))


def test_suffixes_are_sorted_to_requested_depth(monkeypatch):
    monkeypatch.setattr(suffix_sort, "STEP_SUFFIXES", 8)

    @settings(deadline=None, max_examples=300)
    @given(BYTES, st.integers(1, 60))
    def check(data, depth):
        prefixes = [
            data[start : start + depth].ljust(depth, b"\0")
            for start in range(len(data))
        ]
        suffix_array = suffix_sort.sort_suffixes(data, depth)
        assert sorted(suffix_array) == list(range(len(data)))
        assert [prefixes[start] for start in suffix_array] == sorted(prefixes)

    check()


def test_query_matches_brute_force(spark, data_dir, table):
    texts = rows(table("documents"), "doc_id", "text")
    assert rows(queries.repeated_passages(spark, data_dir)) == [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in reference_span_removal(texts, 200)
    ]


def test_skewed_anchors_periodic_text_and_boundaries_match_brute_force(
    documents, no_broadcast
):
    rng = random.Random(0)
    passage = generate_text("common", 12)
    texts = [
        f"{generate_text(i, 6)}{passage[: rng.randint(15, 60)]}{generate_text(-i, 6)}"
        for i in range(150)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=200)) for _ in range(20)]
    texts += [
        "z" * 5000,
        "xyz" * 11,
        "q" * 32,
        "r" * 33,
        "é" * 30,
        passage[:31],
        passage[:32],
    ]
    texts += [
        generate_text("split", 20)[:40],
        generate_text("split", 20)[40:],
        generate_text("split", 20)[20:60],
    ]
    doc_rows = list(enumerate(texts))
    assert_removal_matches_reference(
        remove_duplicate_substrings(documents(*doc_rows), 32, block_bytes=2000),
        doc_rows,
        32,
    )


def test_edge_case_rows_match_brute_force(odd_documents):
    assert_removal_matches_reference(
        remove_duplicate_substrings(odd_documents), edge_case_rows(), 200
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_duplicate_substrings(documents()).isEmpty()
