"""Array representations of text batches, for vectorized word and n-gram hashing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are many times larger than the input text, so process texts in small slices.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 11

# Increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), self.lengths
        )

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes of whole texts. Nulls become empty strings."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = min(
            np.searchsorted(end_offsets, end_offsets[start] + size, "right"),
            start + SLICE_ROWS,
        )
        yield texts[start:end]
        start = end


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a leading and a trailing space to each text, so words of adjacent texts never merge."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(space, texts, space, separator)


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the code points of each non-null text. Invalid UTF-8 is replaced with U+FFFD."""
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    values = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return RaggedArray(values, lengths_to_offsets([len(text) for text in decoded]))


def translate(code_points: np.ndarray, map_char: Callable[[str], str]) -> np.ndarray:
    """Map every code point through ``map_char``, which is called once per distinct character."""
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_codes.max(initial=0) + 1, np.uint32)
    lookup_table[distinct_codes] = [
        ord(map_char(chr(code))) for code in distinct_codes.tolist()
    ]
    return lookup_table[code_points]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_words(code_units: RaggedArray, word_mask: np.ndarray) -> RaggedArray:
    """Return a 64-bit hash of each word, a run of code units where ``word_mask`` is true.

    Rows must not begin or end inside a word.
    """
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    offsets = np.searchsorted(boundaries[::2], code_units.offsets)
    boundaries *= code_units.values.itemsize
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    data = np.concatenate([code_units.values.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    chunk_counts = (sizes + 7) >> 3
    first_chunk = lengths_to_offsets(chunk_counts)[:-1]
    word_index = np.repeat(np.arange(len(starts)), chunk_counts)
    byte_offset = (np.arange(len(word_index)) - first_chunk[word_index]) << 3
    excess_bits = (np.maximum(byte_offset + 8 - sizes[word_index], 0) << 3).view(
        np.uint64
    )
    chunks = uint64_windows[starts[word_index] + byte_offset] << excess_bits
    salt = (
        (byte_offset.view(np.uint64) << np.uint64(8)) + excess_bits + np.uint64(1)
    ) * GOLDEN_RATIO_64
    return RaggedArray(np.add.reduceat(mix64(chunks + salt), first_chunk), offsets)


def hash_ngrams(items: RaggedArray, ngram_size: int) -> RaggedArray:
    """Return a polynomial hash of every n-gram in each row, with the same dtype as ``items``."""
    multiplier = GOLDEN_RATIO_64.astype(items.values.dtype)
    window_count = max(len(items.values) - ngram_size + 1, 0)
    hashes = np.full(window_count, ngram_size, items.values.dtype)
    is_within_row = np.ones(len(items.values) + ngram_size, bool)
    for shift in range(ngram_size):
        hashes += items.values[shift : shift + window_count]
        hashes *= multiplier
    for shift in range(1, ngram_size):
        is_within_row[items.offsets[1:] - shift] = False
    lengths = np.maximum(items.lengths - ngram_size + 1, 0)
    return RaggedArray(
        hashes[is_within_row[:window_count]], lengths_to_offsets(lengths)
    )


def count_buckets(
    bits: int, *hash_arrays: RaggedArray
) -> tuple[RaggedArray, np.ndarray]:
    """Bucket hashes by their top ``bits`` bits, and return each row's distinct buckets and counts."""
    row_count = len(hash_arrays[0].offsets) - 1
    key_type = np.uint32 if row_count << bits < 1 << 32 else np.uint64
    row_keys = np.arange(row_count + 1, dtype=key_type) << bits
    keys = np.concatenate(
        [
            np.repeat(row_keys[:-1], hashes.lengths)
            | (hashes.values >> (8 * hashes.values.itemsize - bits)).astype(
                key_type, copy=False
            )
            for hashes in hash_arrays
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(is_run_start(keys))
    distinct_keys = keys[run_starts]
    buckets = (distinct_keys & ((1 << bits) - 1)).astype(np.int32)
    return RaggedArray(buckets, np.searchsorted(distinct_keys, row_keys)), np.diff(
        run_starts, append=len(keys)
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row's values, or 0 for an empty row."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, producing one result per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts, size)]
        )

    return arrow_udf(apply, result_type)(text)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
