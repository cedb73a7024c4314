import math

import numpy as np
import pyarrow as pa
import pytest

from grantlake.llm import embedding_dedup
from grantlake.llm.binary_codes import QuantizedVectors, safe_normalize_rows, encode
from grantlake.llm.embedding_dedup import LshBands, group_similar_embeddings
from tests.llm.corpus import connected_components
from tests.support import rows

SCHEMA = "vec_id bigint, embedding array<double>, node string, digest string"


def make_pairs_with_cosine(cosine, num_pairs, dim=64):
    rng = np.random.default_rng(0)
    first = safe_normalize_rows(rng.normal(size=(num_pairs, dim)))
    noise = rng.normal(size=(num_pairs, dim))
    orthogonal = safe_normalize_rows(noise - np.vecdot(noise, first)[:, None] * first)
    return first, cosine * first + math.sqrt(1 - cosine**2) * orthogonal


def encode_vectors(unit_vectors, bits=128, seed=0):
    return QuantizedVectors.of(pa.table(encode(unit_vectors, bits, seed)))


def test_cosine_estimates_are_unbiased_over_rotations():
    first, second = make_pairs_with_cosine(0.6, 1)
    estimates = [
        encode_vectors(first, seed=seed).estimates(encode_vectors(second, seed=seed))
        for seed in range(500)
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)


def test_bounds_keep_pairs_at_threshold_and_prune_dissimilar_pairs():
    first, second = make_pairs_with_cosine(0.9, 1000)
    is_candidate = encode_vectors(first).may_reach(encode_vectors(second), 0.9)
    assert is_candidate.diagonal().all()
    assert is_candidate.sum() < 1010


@pytest.mark.parametrize("band_bits", [4, 12, 20])
def test_lsh_bands_maintain_recall_across_table_sizes(band_bits):
    bands = LshBands(band_bits, cosine=0.9, recall=0.99, seed=0)
    bits = bands.code_bits(64)
    keys = [
        bands.keys(encode_vectors(side, bits).signs, bands.number(bits))
        for side in make_pairs_with_cosine(0.9, 2000)
    ]
    assert (keys[0] == keys[1]).any(axis=1).mean() >= 0.98


def test_groups_match_brute_force_with_tiles_chains_and_large_groups(
    frame, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "CENTRE_SAMPLE", 50)
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=64)
    tight_cluster, loose_cluster = (
        centroid + std * rng.normal(size=(120, 64)) for std in (0.1, 0.35)
    )
    angles = np.arange(8)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    boundary_pairs = [
        *make_pairs_with_cosine(0.8999, 40),
        *(-side for side in make_pairs_with_cosine(0.9001, 40)),
    ]
    vectors = rng.permutation(
        np.vstack(
            [tight_cluster, loose_cluster, loose_cluster[:9], [centroid] * 30, chain]
        )
    )
    vectors = np.vstack([vectors, *boundary_pairs])
    adjacency = safe_normalize_rows(vectors) @ safe_normalize_rows(vectors).T >= 0.9
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    embeddings = frame(
        SCHEMA, *((i, vector, "", "") for i, vector in enumerate(vectors.tolist()))
    )
    assert rows(group_similar_embeddings(embeddings, recall=0.99999, cell_rows=16)) == [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in roots.items()
    ]


def test_invalid_vectors_have_no_neighbours(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e200, 2e200]),
        (22, [1e-200, 2.1e-200]),
    ]
    edge_cases = [(20, None), (23, [1.0, 2.0, 0.0]), (None, [1.0, 2.0])]
    embeddings = frame(
        SCHEMA,
        *(
            (*row, "", "")
            for row in [*enumerate(invalid_vectors * 2), *valid_rows, *edge_cases]
        )
    )
    assert rows(group_similar_embeddings(embeddings)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]


def test_empty_input_returns_no_groups(frame):
    assert group_similar_embeddings(frame(SCHEMA)).isEmpty()
