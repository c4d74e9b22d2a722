"""Spark column expressions that compute token ids and token counts from a tokenizer file.

Subword tokenizers process about a megabyte per second, but most never merge tokens across a space.
For those, texts are split into words, each worker encodes a word once and caches its ids, and the
ids are reassembled with Arrow. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import hashlib
import importlib.metadata
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, replace

from viromart.llm import texts as tx
from viromart.llm.texts import RaggedArray

EncodeFn = Callable[[str], list[int]]

# Size limit of each worker's word cache, counting both the words and their ids.
_WORD_CACHE_BYTES = 48 << 20
_SLICE_BYTES = 8 << 20

# SentencePiece represents a space as this character, and treats it as a space in the input.
_SPACE_MARK = "▁"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Uncached words are encoded in batches of this size, delimited by a rare separator word.
_WORDS_PER_CALL = 128
_WORD_SEPARATOR = "~"

# Edge-case words. Word-by-word encoding is used only if no two of them affect each other's ids.
_PROBE_WORDS = (
    "the",
    "of",
    "New",
    "York",
    "it's",
    "12",
    ".",
    "(",
    "\n",
    "a\n",
    "\tb",
    "́",
    "ΟΣ",
    "語",
)


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer: a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file.

    No BOS, EOS or other special tokens are added, and no truncation or padding is applied. Special
    token strings that appear in a text get the library's default handling.
    """

    library: str
    model: bytes

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Tokenizer:
        """Load a file from the submitting machine. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if directory is None else directory,
            filename,
        )
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the model file and the installed version of its library."""
        library_version = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.model).hexdigest()

    def encoder(self) -> EncodeFn:
        """Return a function that encodes a text to token ids using the underlying library."""
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.model).encode
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return lambda text: tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )[0].ids

    def is_wordwise(self) -> bool:
        """Return whether space-separated words can be encoded independently with the same result."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        elif json.loads(self.model).get("pre_tokenizer") is None:
            return False
        else:
            pieces = tokenizers.Tokenizer.from_buffer(self.model).get_vocab()
        if any(" " in piece.replace(_SPACE_MARK, " ").lstrip(" ") for piece in pieces):
            return False
        encode = self.encoder()
        return all(
            encode(f"{left} {right}") == encode(left) + encode(right)
            for left in _PROBE_WORDS
            for right in (*_PROBE_WORDS, " a", " ")
        )

    def normalised(self, text: Column) -> Column:
        """Normalize the text without changing its token ids. Null becomes an empty string."""
        text = coalesce(text, lit(""))
        encode = self.encoder()
        if self.library == "sentencepiece" and encode(f"a{_SPACE_MARK * 2}b") == encode(
            "a  b"
        ):
            text = replace(text, lit(_SPACE_MARK), lit(" "))
        # Words separated only by a newline would otherwise count as one word and rarely hit the cache.
        pairs = product(("", *_PROBE_WORDS), repeat=2)
        if (
            all(encode("\n".join(p)) == encode(" ".join(p)) for p in pairs)
            and self.is_wordwise()
        ):
            text = replace(text, lit("\n"), lit(" "))
        return text

    def map_ids(
        self,
        text: Column | str,
        func: Callable[[RaggedArray], pa.Array],
        result_type: str,
    ) -> Column:
        """Apply ``func`` to the token ids of each slice of texts, producing one result per text."""
        library = self.library
        is_wordwise = self.is_wordwise()
        # Workers keep broadcast values between tasks, so the encoder and its cache are reused too.
        broadcast_state = SparkSession.active().sparkContext.broadcast(
            {"model": self.model}
        )

        def apply(texts: pa.Array) -> pa.Array:
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = BatchEncoder(
                    Tokenizer(library, state["model"]).encoder()
                )
            encoder = state["encoder"]
            return func(encoder.by_word(texts) if is_wordwise else encoder.whole(texts))

        return tx.map_texts(text, apply, result_type, _SLICE_BYTES)

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in the full text, or 0 for null."""
        return self.map_ids(text, lambda ids: pa.array(ids.lengths), "long")


class BatchEncoder:
    """Encodes batches of non-null texts, caching the token ids of previously seen words."""

    def __init__(self, encode: EncodeFn, memo_bytes: int = _WORD_CACHE_BYTES) -> None:
        self._encode = encode
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        separator_ids = encode(_WORD_SEPARATOR)
        ignores_spaces = encode(f" {_WORD_SEPARATOR}  ") == encode(_WORD_SEPARATOR)
        self._divider_id = (
            separator_ids[0] if len(separator_ids) == 1 and ignores_spaces else None
        )

    def whole(self, texts: pa.Array) -> RaggedArray:
        return RaggedArray.from_arrow(self._encode_each(texts.cast(pa.large_binary())))

    def by_word(self, texts: pa.Array) -> RaggedArray:
        words, word_offsets = _split_at_spaces(tx.to_utf8_bytes(texts))
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return RaggedArray(
            ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(np.int64)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids = (
            self._encode(text.decode(errors="replace")) for text in texts.to_pylist()
        )
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in one call, falling back to :meth:`_encode_each` if the ids can't be split."""
        if self._divider_id is not None:
            joined = f" {_WORD_SEPARATOR} ".encode().join(
                [b"", *words.to_pylist(), b""]
            )
            ids = np.array(self._encode(joined.decode(errors="replace")), np.uint32)
            separator_positions = np.flatnonzero(ids == self._divider_id)
            if len(separator_positions) == len(words) + 1:
                return (
                    RaggedArray(ids, separator_positions)
                    .where(ids != self._divider_id)
                    .to_arrow()
                )
        return self._encode_each(words)

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the token ids of each distinct word, encoding and caching any misses."""
        while self._words.nbytes + self._ids.nbytes > self._memo_bytes and len(
            self._words
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        return self._ids.take(cache_indices)


def _split_at_spaces(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the first space of each run of spaces.

    Returns the words and the index of each text's first word.
    """
    data = texts.values
    is_split = np.append(data == ord(" "), False)
    is_split[1:] &= (data != ord(" ")) & (data != _SPACE_MARK.encode()[-1])
    is_split[texts.offsets] = is_split[texts.offsets - 1] = False
    splits = np.flatnonzero(is_split)
    splits_before = np.searchsorted(splits, texts.offsets)
    byte_offsets = np.insert(
        splits - np.arange(len(splits)), splits_before, texts.offsets - splits_before
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data[~is_split[:-1]])]
    words = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
    return words, splits_before + np.arange(len(splits_before))
