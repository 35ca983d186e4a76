"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platterwatch.llm.arrays import (
    to_binary_column,
    get_byte_buffers,
    lengths_to_offsets,
    expand_ranges,
)

# Per-worker word cache limits. The whole cache is cleared when either is exceeded.
REMEMBERED_WORDS = 2**21
MAX_CACHE_BYTES = 2**26

# Bytes of text per encode call. Each call scans the word cache once.
ENCODE_BYTES = 2**23

_WORDS_PER_TEXT = 256
_TEXTS_PER_CALL = 64


class SharedTokenizer:
    """A tokenizer whose definition is read on the driver and broadcast to the executors.

    A relative ``path`` is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    ``end_id`` is appended to every document.
    """

    def __init__(
        self, spark: SparkSession, path: str, folder: str | None = None, end_id: int = 0
    ) -> None:
        definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), path
        ).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` as little-endian uint32, and the offsets of each text."""
        token_ids, offsets = _get_encoder(self._definition.value).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, lengths = [np.zeros(0, "<u4")], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            token_ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            lengths.extend(map(len, encoded))
        return np.concatenate(token_ids), lengths_to_offsets(
            np.array(lengths, np.int64)
        )


class _WordEncoder(_TextEncoder):
    """Encoder for byte-level tokenizers that caches token ids per word, producing the same output much faster.

    These tokenizers never merge a non-whitespace character with a following space, so texts can safely be split there.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, "<u4"),
            np.zeros(1, np.int64),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_byte_buffers(texts)
        boundaries = _word_boundary_mask(data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = to_binary_column(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        starts = self._offsets[cache_indices]
        stops = self._offsets[cache_indices + 1]
        encoded_words = to_binary_column(
            self._ids[expand_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )
        token_buffer, byte_offsets = get_byte_buffers(encoded_words.take(words.indices))
        return (
            token_buffer.view("<u4"),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode ``words`` and add them to the cache.

        Words are concatenated into longer texts for encoding, and their boundaries recovered from token byte lengths.
        """
        data, offsets = get_byte_buffers(words)
        is_text_boundary = ~_word_boundary_mask(data)[offsets]
        is_text_boundary[::_WORDS_PER_TEXT] = True
        token_ids, _ = super().encode(
            to_binary_column(data, offsets[is_text_boundary]).cast(pa.string())
        )
        stops = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets[1:]
        )
        self._offsets = np.append(self._offsets, len(self._ids) + stops)
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.append(
            self._ids, token_ids
        )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces that follow a known non-whitespace character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_boundary


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _TextEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        _WordEncoder(definition)
        if _splits_at_words(json.loads(definition))
        else _TextEncoder(definition)
    )


def _splits_at_words(config: dict) -> bool:
    """Return whether ``config`` is plain byte-level BPE, whose tokens reproduce the input bytes exactly."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(map(_is_plain_token, config.get("added_tokens", [])))
    )


def _is_plain_token(added_token: dict) -> bool:
    is_context_sensitive = any(
        map(added_token.get, ("lstrip", "rstrip", "single_word"))
    )
    return not is_context_sensitive and all(
        "!" <= char <= "~" for char in added_token["content"]
    )
