"""Tokenize texts with a ``tokenizers`` file, caching the token ids of each distinct word."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from watchtide.llm import arrays

ID_TYPE = np.dtype("<u4")
_SPLIT_CHARS = " \n.,"
_REMEMBERED_BYTES = 100_000_000
# Memory overhead per cache entry, on top of the word's bytes and token ids.
_CACHE_ENTRY_BYTES = 150


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens are guaranteed not to span a boundary from :func:`_find_word_boundaries`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(_SPLIT_CHARS)
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets at which the byte-level pre-tokenizer always splits.

    These are spaces or newlines after a known non-whitespace character (printable ASCII or U+00C0 to
    U+07FF), and periods or commas after a lowercase ASCII letter.
    """
    current_byte = data[2:]
    prev_byte = data[1:-1]
    lead_byte = data[:-2]
    after_non_space = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_space, is_newline, is_period, is_comma = (
        current_byte == ord(char) for char in _SPLIT_CHARS
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    return (
        np.flatnonzero(
            (after_non_space & (is_space | is_newline))
            | (after_letter & (is_period | is_comma))
        )
        + 2
    )


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def _learn(self, words: np.ndarray) -> pa.BinaryArray:
        texts = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, ID_TYPE)
        byte_lengths = (
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            * ID_TYPE.itemsize
        )
        encoded_words = arrays.to_binary_array(token_ids, byte_lengths)
        self._known.update(zip(words, encoded_words.to_numpy(zero_copy_only=False)))
        self._known_bytes += (
            token_ids.nbytes + sum(map(len, words)) + _CACHE_ENTRY_BYTES * len(words)
        )
        return encoded_words

    def _ids_of(self, words: np.ndarray) -> pa.BinaryArray:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        return pc.replace_with_mask(
            cached_ids,
            is_cache_miss,
            self._learn(words[is_cache_miss.to_numpy(zero_copy_only=False)]),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the token count of each text."""
        text_bytes = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_offsets = arrays.counts_to_offsets(list(map(len, text_bytes)))
        word_offsets = arrays.distinct(
            np.concatenate([text_offsets, _find_word_boundaries(data)])
            if self._by_word
            else text_offsets
        )
        words = arrays.to_binary_array(data, np.diff(word_offsets)).dictionary_encode()
        encoded = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        token_offsets = (
            np.frombuffer(encoded.buffers()[1], np.int32, len(word_offsets))
            // ID_TYPE.itemsize
        )
        return np.frombuffer(encoded.buffers()[2], ID_TYPE, token_offsets[-1]), np.diff(
            token_offsets[np.searchsorted(word_offsets, text_offsets)]
        )
