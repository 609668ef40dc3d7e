"""Document tokenization, chunking and token counting."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from wardlake.llm.corpus import KEY_COLUMNS, select_key_and_text, text_or_empty
from wardlake.llm.workers import blocks, map_blocks, ship_library

# A worker clears its token cache once it exceeds this many words (about 40 MB).
MAX_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_BATCH = 256

# A simple word is a run of these letters followed by this punctuation.
# The probe text covers each character in every position.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PUNCTUATION = '.,:;!?")*&%$#'
_PROBE_TEXT = " \t\r\n".join(
    f"{char}b{char}{punct}{punct} 12 it's"
    for char, punct in zip(_LETTERS, itertools.cycle(_PUNCTUATION))
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file, which must be readable by every executor, and the end-of-sequence (EOS) token id."""

    path: str = field(
        default_factory=lambda: os.path.join(
            os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
        )
    )
    end_id: int = 1

    def narrowest_type(self) -> str:
        """Return the smallest little-endian NumPy dtype (uint16 or uint32) that fits every token id."""
        return (
            "<u2"
            if max(_get_encoder(self.path).tokenizer.get_vocab_size() - 1, self.end_id)
            < 1 << 16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets delimiting the texts."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _TokenCache:
    """Caches token ids by string. ``encode_fn`` returns the token ids and offsets for cache misses."""

    def __init__(
        self, encode_fn: Callable[[list[str]], tuple[Sequence[int], np.ndarray]]
    ):
        self._encode = encode_fn
        self._forget()

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        n_cached = len(self._words)
        id_arrays = [self._ids]
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        for start in range(n_cached, len(dict_encoded.dictionary), _WORDS_PER_BATCH):
            ids, offsets = self._encode(
                dict_encoded.dictionary.slice(start, _WORDS_PER_BATCH).to_pylist()
            )
            id_arrays.append(
                pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))
            )
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(id_arrays)
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


class _Encoder:
    """Tokenizes text, caching per word if a probe shows the tokenizer is case-insensitive and context-independent."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        word_end_ids = [
            token_id
            for token, token_id in self.tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        self._ends_word = np.isin(
            np.arange(self.tokenizer.get_vocab_size()), word_end_ids
        )
        self._stems, self._others = _TokenCache(self._encode_stems), _TokenCache(
            self._encode_others
        )
        self._by_word = bool(suffix) and self._encode_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            return self._encode_by_word(texts)
        ids_per_text = pa.array(
            [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.uint32())
        )
        return ids_per_text.values.to_numpy(), ids_per_text.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode simple words as a lowercased stem plus trailing punctuation, and look up other words unchanged."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        unique_words = dict_encoded.dictionary
        stems = pc.ascii_rtrim(unique_words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(unique_words, _LETTERS)
        is_simple = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(unique_words),
        )
        stem_ids = self._stems.ids_of(pc.utf8_lower(pc.if_else(is_simple, stems, "")))
        other_ids = self._others.ids_of(pc.if_else(is_simple, suffixes, unique_words))
        interleaved = pa.concat_arrays([stem_ids, other_ids]).take(
            np.arange(2 * len(unique_words)).reshape(2, -1).T.ravel()
        )
        ids_per_word = pa.ListArray.from_arrays(
            interleaved.offsets[::2], interleaved.values
        ).take(dict_encoded.indices)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_stems(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the stems as one string for speed. Each non-empty stem yields exactly one end-of-word token."""
        (encoding,) = self.tokenizer.encode_batch_fast(
            [" ".join(stems)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return ids, offsets.take(np.cumsum([0, *map(bool, stems)]), mode="clip")

    def _encode_others(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )


@functools.lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)


def tokenize_into_chunks(
    documents: DataFrame, vocabulary: Vocabulary, max_length: int, dtype: str = "<u4"
) -> DataFrame:
    """Tokenize each row, append the EOS token and split into chunks of ``max_length``; only the last may be shorter.

    Each chunk has its document's key, ``piece`` (chunk index), ``start`` (token offset), ``length``, and ``ids``
    packed as bytes of ``dtype``. A null or empty text yields one chunk containing only the EOS token. Duplicates and
    rows with null document ids are processed normally, and other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, doc_offsets = vocabulary.encode(batch["text"])
            ids = ids.astype(dtype, copy=False)
            chunk_counts = -(-np.diff(doc_offsets) // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
            )
            chunk_offsets = np.append(
                doc_offsets[doc_indices] + chunk_indices * max_length, len(ids)
            )
            byte_offsets = pa.array(chunk_offsets * ids.itemsize, pa.int32()).buffers()[
                1
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(doc_indices) for name in KEY_COLUMNS},
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": np.diff(chunk_offsets),
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(doc_indices),
                        [None, byte_offsets, pa.py_buffer(ids)],
                    ),
                }
            )

    schema = "doc_id bigint, text_hash bigint, piece int, start bigint, length bigint, ids binary"
    return map_blocks(select_key_and_text(documents), tokenize_batches, schema)


def token_count(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the ``text`` column, including the EOS token."""
    ship_library(spark)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                n
                for block in blocks([texts])
                for n in np.diff(vocabulary.encode(block)[1])
            ],
            pa.int64(),
        )

    return arrow_udf(count_tokens, "bigint")(text_or_empty())
