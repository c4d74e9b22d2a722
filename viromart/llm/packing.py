"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a short vector and projected onto the corpus's top
principal components. Documents are sorted along a Hilbert curve in that space, which preserves
locality. The token stream is then split into fixed-length sequences; only the last is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from viromart.llm import texts as tx
from viromart.llm.hilbert import hilbert_keys
from viromart.llm.texts import RaggedArray
from viromart.llm.tokenizer import Tokenizer
from viromart.operators.ordering import count_before, sum_before, with_running
from viromart.session import materialize

ID_BYTES = 4
VECTOR_WIDTH = 64
_KEY_BITS = 60


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Return one row per document piece, with its offsets in the document and in its sequence.

    Each document is encoded as the token ids of its full text followed by ``end_id``; null text is
    treated as empty. The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset``, ``copy`` and ``ids`` (little-endian uint32).

    Every input row is packed. Rows with the same id, including null, are numbered from 0 in
    ``copy``. Rows are sorted by ``copy`` before the Hilbert key so that a duplicate does not
    directly follow its original. Ties on the Hilbert key are broken by id.
    """
    text = tokenizer.normalised(col("text"))
    encoded = tokenizer.map_ids(
        text, lambda ids: _encode(ids, end_id), "ids binary, vector binary"
    )
    tokenized = materialize(
        documents.select("doc_id", encoded.alias("encoded")).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "encoded.*",
            (octet_length("encoded.ids") / ID_BYTES).cast("long").alias("doc_tokens"),
            xxhash64("encoded.ids").alias("content"),
        )
    )
    # Sort only these narrow columns and join the token ids back later, so they are shuffled once.
    sort_keys = materialize(
        tokenized.select(
            "row",
            struct("doc_id").alias("document"),
            "content",
            "doc_tokens",
            _hilbert_sort_key(tokenized.select("vector"), dimensions).alias("key"),
        )
    )
    numbered = with_running(
        sort_keys, ["document"], ["content", "row"], copy=count_before()
    )
    sort_cols = ["copy", "key", "document"]
    offsets = with_running(
        materialize(numbered), [], sort_cols, first=sum_before("doc_tokens")
    )
    return _split_at_sequence_boundaries(
        tokenized.join(offsets.select("row", "copy", "first"), "row"), sequence_length
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    pad_hex = lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        concat(ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
    )


def _encode(ids: RaggedArray, end_id: int) -> pa.Array:
    """Return each document's token ids as bytes and a unit vector of its hashed log counts."""
    buckets, counts = tx.count_buckets(20, tx.hash_ngrams(ids, 1))
    n_rows = len(ids.lengths)
    flat_indices = (
        buckets.row_numbers().astype(np.int64) * VECTOR_WIDTH
        + buckets.values % VECTOR_WIDTH
    )
    signs = np.where(buckets.values & VECTOR_WIDTH, np.float32(1), np.float32(-1))
    weights = signs * (1 + np.log(counts.astype(np.float32)))
    vectors = np.bincount(flat_indices, weights, n_rows * VECTOR_WIDTH).reshape(
        n_rows, VECTOR_WIDTH
    )
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # Integer moments do not depend on summation order, so the Hilbert keys are reproducible.
    quantized = np.rint(127 * vectors).astype(np.int8)
    terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    return tx.make_struct_array(
        ids=_to_binary_array(terminated_ids, ids.offsets + np.arange(n_rows + 1)),
        vector=_to_binary_array(
            quantized.ravel(), VECTOR_WIDTH * np.arange(n_rows + 1)
        ),
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        tx.to_utf8_bytes(vectors)
        .values.view(np.int8)
        .reshape(-1, VECTOR_WIDTH)
        .astype(np.float64)
    )


def _mean_and_covariance(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    size = VECTOR_WIDTH + 1

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size), np.int64)
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _to_matrix(batch["vector"])]
            )
            gram += (augmented.T @ augmented).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(gram.size), "total": gram.ravel()})

    sums = (
        vectors.mapInArrow(sum_partition_moments, "cell long, total long")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((size, size))
    for flat_index, value in sums.collect():
        moments.flat[flat_index] = value
    moments /= max(moments[0, 0], 1)
    return moments[0, 1:], moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _hilbert_sort_key(vectors: DataFrame, dimensions: int) -> Column:
    """Return the Hilbert key of the ``vector`` column after a PCA fitted on ``vectors``."""
    mean, covariance = _mean_and_covariance(vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    projection = eigenvectors[:, ::-1][:, :dimensions] / np.sqrt(
        max(eigenvalues[-1], 1e-9)
    )
    bits = min(_KEY_BITS // dimensions, 16)

    def compute_keys(batch: pa.Array) -> pa.Array:
        # tanh spreads roughly Gaussian coordinates almost uniformly over the grid.
        coordinates = (1 + np.tanh((_to_matrix(batch) - mean) @ projection)) / 2
        return pa.array(
            hilbert_keys((coordinates * ((1 << bits) - 1)).astype(np.int64), bits)
        )

    return arrow_udf(compute_keys, "long")("vector")


def _split_at_sequence_boundaries(
    documents: DataFrame, sequence_length: int
) -> DataFrame:
    """Split documents at sequence boundaries, given their global token offset in ``first``."""
    doc_start = col("first")
    doc_end = col("first") + col("doc_tokens")
    sequence_ids = expr(
        f"sequence(first DIV {sequence_length:d}, (first + doc_tokens - 1) DIV {sequence_length:d})"
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    start = piece_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - piece_start
    ids = substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return documents.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "copy",
        ids.alias("ids"),
    )
