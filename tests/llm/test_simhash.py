import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.llm import queries
from grantlake.llm.simhash import (
    find_pairs_within_radius,
    drop_near_duplicates,
    fingerprint,
    group_by_simhash,
)
from tests.llm.corpus import connected_components, generate_text
from tests.support import rows


def reference_fingerprint(text, shingle_size=3):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = (
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(texts, radius):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    roots = connected_components(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root) for doc_id, root in roots.items()
    )


@settings(deadline=None)
@given(st.text("aAbÉ \t\n\x0b\x0c\r\x1c\x85\xa0"), st.integers(1, 4))
def test_fingerprint_matches_reference(text, shingle_size):
    assert fingerprint(text.encode(), shingle_size) % 2**64 == reference_fingerprint(
        text, shingle_size
    )


def test_shingles_span_chunk_boundaries_in_long_text():
    text = " ".join(letter * 700_000 for letter in "abcde")
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_pairs_within_hamming_radius_match_brute_force_per_bucket(radius):
    rng = random.Random(radius)
    base = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randrange(6)) for _ in range(300))
    fingerprints = [base ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    bucket_ends = np.repeat([1, 64, 70, 300], [1, 63, 6, 230])
    expected = [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(
                *find_pairs_within_radius(
                    np.array(fingerprints, np.uint64), bucket_ends, radius
                )
            )
        )
        == expected
    )


def test_query_matches_brute_force(spark, data_dir, table):
    expected = reference_duplicate_groups(
        rows(table("documents"), "doc_id", "text"), radius=2
    )
    assert rows(queries.simhash_duplicates(spark, data_dir)) == expected


def test_splitting_skewed_buckets_preserves_components(documents):
    texts = [
        (doc_id, f"{generate_text('base', 300)} {generate_text(doc_id, 5)}")
        for doc_id in range(200)
    ]
    expected = [
        (doc_id, root)
        for doc_id, _, root in reference_duplicate_groups(texts, radius=2)
    ]
    assert 1 < len({root for _, root in expected}) < 150
    groups_df = group_by_simhash(documents(*texts), bucket_rows=16)
    assert rows(groups_df, "doc_id", "component_id") == expected


def test_drop_near_duplicates_keeps_one_full_row_per_group(odd_documents):
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.dtypes == odd_documents.dtypes
    assert [row[0] for row in rows(deduped_df, "doc_id")] == [-(2**62), 1, 4, 6, 8, 10]


def test_empty_input_returns_no_groups(documents):
    assert group_by_simhash(documents()).isEmpty()
