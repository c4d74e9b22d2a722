"""Word shingles and SuperMinHash signatures (Ertl, 2017), computed one slice of texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viromart.llm import texts as tx
from viromart.llm.texts import RaggedArray

_FRACTION_BITS = np.uint64(40)
_PICK_BITS = np.uint64(24)
_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    words than ``shingle_size`` has a single shingle of all its words, and a text with no words has
    no shingles.
    """
    utf8 = tx.to_utf8_bytes(tx.pad_with_spaces(pc.ascii_lower(texts)))
    word_mask = (utf8.values != 0x20) & ((utf8.values < 0x09) | (utf8.values > 0x0D))
    word_hashes = tx.hash_words(utf8, word_mask)
    pad_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(shingle_size - word_hashes.lengths, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    shingles = tx.hash_ngrams(
        RaggedArray(padded, tx.lengths_to_offsets(word_hashes.lengths + pad_lengths)),
        shingle_size,
    )
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = tx.is_run_start(shingles.values)
    is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)


def compute_signatures(sets: RaggedArray, size: int) -> np.ndarray:
    """Return a SuperMinHash signature of ``size`` values for each set.

    The fraction of slots in which two signatures agree estimates the sets' Jaccard similarity.

    Each element generates its own permutation of the slots and gives the slot of rank ``j`` the
    candidate value ``j`` plus a random fraction. Each slot keeps its minimum. Because an element
    has only one slot per rank, the minima come from different elements more often than with
    independent hashes, which lowers the variance. A set is complete once all its slots are filled,
    since later ranks only produce larger values; a large set is complete after the first rank.
    """
    signatures = np.full((len(sets.lengths), size), _EMPTY_SLOT, np.uint64)
    rng_states = sets.values.copy()
    set_ids = sets.row_numbers().astype(np.int64)
    # Each element's partial Fisher-Yates shuffle of the slots, stored as value XOR position. All
    # zeros is the identity permutation, so the table needs no further initialization. It is only
    # allocated for elements that are still active after the first rank.
    permutations = row_offsets = None
    for rank in range(size):
        rng_states += tx.GOLDEN_RATIO_64
        random_bits = tx.mix64(rng_states)
        fraction = random_bits >> _PICK_BITS
        swap_bits = random_bits & ((1 << _PICK_BITS) - 1)
        swap_index = rank + (swap_bits * np.uint64(size - rank) >> _PICK_BITS).view(
            np.int64
        )
        slots = swap_index
        if permutations is not None:
            slots = permutations[row_offsets + swap_index] ^ swap_index
            permutations[row_offsets + swap_index] = (
                permutations[row_offsets + rank] ^ rank ^ swap_index
            )
        candidates = np.uint64(rank) << _FRACTION_BITS | fraction
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, candidates)

        active = np.flatnonzero((signatures.max(axis=1) == _EMPTY_SLOT)[set_ids])
        if not len(active):
            break
        if permutations is None:
            permutations = np.zeros(len(active) * size, np.min_scalar_type(size - 1))
            row_offsets = np.zeros(len(rng_states), np.int64)
            row_offsets[active] = size * np.arange(len(active))
            permutations[(row_offsets + swap_index)[active]] = swap_index[active]
        if len(active) < len(rng_states):
            rng_states = rng_states[active]
            set_ids = set_ids[active]
            row_offsets = row_offsets[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band to a 64-bit key."""
    salted = signatures + tx.GOLDEN_RATIO_64 * np.arange(
        1, signatures.shape[1] + 1, dtype=np.uint64
    )
    return (
        tx.mix64(salted)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
