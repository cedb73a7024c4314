"""Suffix sorting of a single block by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from collections import deque

import numpy as np

# Suffixes are initially bucketed by their first Q bytes.
Q = 5

# Two bucket pointers and a position are packed into one 63-bit sort key.
POSITION_BITS = 21
MAX_BYTES = 2**POSITION_BITS - 1

# Approximate number of suffixes refined per step. A step always processes whole buckets.
STEP_SUFFIXES = 1 << 15


def read_uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read the 8-byte window at each position as a uint64, zero-padded past the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=1)


def sort_suffixes(data: bytes, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` bytes of each suffix.

    Each suffix points to its bucket, whose members share a prefix of known length. A bucket is
    split by sorting its members on the bucket pointers just past that prefix. Pointers are
    updated in place, so each step benefits from all earlier refinements.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a block holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    bucket_pointers = np.zeros(size + 1, np.int64)
    prefix_lengths = np.append(np.full(size, Q, np.int32), np.int32(depth))

    def refine_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the slots by key and return those whose buckets need further refinement."""
        keys.sort()
        suffix_array[slots] = suffixes = keys & MAX_BYTES
        keys >>= POSITION_BITS
        starts = np.ones(len(keys) + 1, bool)
        starts[1:-1] = keys[1:] != keys[:-1]
        bucket_pointers[suffixes] = np.maximum.accumulate(slots * starts[:-1]) + 1
        return slots[
            np.flatnonzero(
                ~(starts[:-1] & starts[1:]) & (prefix_lengths[suffixes] < depth)
            )
        ]

    positions = np.arange(size)
    qgrams = (read_uint64_windows(data, ">") >> 64 - 8 * Q).astype(np.int64)
    pending = refine_buckets(positions, qgrams << POSITION_BITS | positions)
    bucket_starts = (
        bucket_pointers[suffix_array[pending[STEP_SUFFIXES::STEP_SUFFIXES]]] - 1
    )
    queue = deque(np.split(pending, pending.searchsorted(bucket_starts)))
    while queue:
        if len(slots := queue.popleft()):
            suffixes = suffix_array[slots]
            prefix_ends = np.minimum(suffixes + prefix_lengths[suffixes], size)
            prefix_lengths[suffixes] += prefix_lengths[prefix_ends]
            buckets = (
                bucket_pointers[suffixes] << POSITION_BITS
                | bucket_pointers[prefix_ends]
            )
            queue.append(refine_buckets(slots, buckets << POSITION_BITS | suffixes))
    return suffix_array


def find_duplicate_starts(data: bytes, is_start: np.ndarray, length: int) -> np.ndarray:
    """Flag ``is_start`` positions whose next ``length`` bytes (at least 8) match another's."""
    suffix_array = sort_suffixes(data, length)
    suffix_array = suffix_array[is_start[suffix_array]]
    left = suffix_array[:-1]
    right = suffix_array[1:]
    windows = read_uint64_windows(data)
    for offset in (length - 8, *range(0, length - 8, 8)):
        is_equal = windows[left + offset] == windows[right + offset]
        left, right = left[is_equal], right[is_equal]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[left] = is_duplicate[right] = True
    return is_duplicate
