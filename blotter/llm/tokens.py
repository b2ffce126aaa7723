"""Batch text tokenization with caching, so each distinct word is tokenized only once."""

import itertools
import json
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm.arrays import to_binary_array, flatten_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 96 * 1024 * 1024
_CACHE_ENTRY_BYTES = 130
# Latin, Greek and Cyrillic letters, with an optional leading space.
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# A byte-level vocabulary maps printable bytes to themselves, and the rest in order from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]
# Byte classes: ASCII whitespace, letter, digit, any other ASCII character, or part of a multi-byte
# character.
_SPACE, _LETTER, _DIGIT, _SIGN, _WIDE = range(5)
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _classify_byte(byte: bytes) -> int:
    class_matches = (
        byte.isspace(),
        byte.isalpha(),
        byte.isdigit(),
        byte.isascii(),
        True,
    )
    return class_matches.index(True)


_BYTE_CLASSES = bytes(_classify_byte(bytes([value])) for value in range(256))


class Encoder:
    """Caching encoder that matches a ``tokenizers`` definition with ``add_special_tokens=False``.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each
    fragment's token ids are stored in a size-bounded cache. For other tokenizers, and for texts
    that contain a special token, the whole text is treated as a single fragment.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self._cuts_at_words = (
            not config["normalizer"] and required.items() <= pre_tokenizer.items()
        )
        self._special = [token["content"] for token in config["added_tokens"]]
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Nulls produce no tokens."""
        texts = texts.fill_null("")
        data, text_offsets = flatten_binary_array(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            is_boundary[1:-1] = _find_word_boundaries(data)
            for token in self._special:
                for i in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[i] : text_offsets[i + 1]] = False
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)

        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        encoded = self._ids_of(fragments.dictionary.to_numpy(zero_copy_only=False))
        ids, token_offsets = flatten_binary_array(
            pa.array(encoded, pa.binary()).take(fragments.indices), TOKEN_ID_DTYPE
        )
        return ids, token_offsets[np.searchsorted(fragment_offsets, text_offsets)]

    def _ids_of(self, fragments: np.ndarray) -> list[bytes]:
        encoded = list(map(self._cache.get, fragments))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        entries = {
            fragment: self._tokenize(fragment) for fragment in fragments[miss_indices]
        }
        for i, ids in zip(miss_indices, entries.values()):
            encoded[i] = ids
        self._remember(entries)
        return encoded

    def _tokenize(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if self._cuts_at_words and _SINGLE_WORD_PATTERN.fullmatch(text):
            # A single word needs no pre-tokenization, and calling the model directly is 3x faster.
            symbols = fragment.decode("latin-1").translate(_BYTE_SYMBOLS)
            ids = [token.id for token in self._model.tokenize(symbols)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _remember(self, entries: dict[bytes, bytes]) -> None:
        """Cache the entries. Eviction is LIFO, because frequent fragments tend to appear early."""
        self._cache.update(entries)
        self._cached_bytes += _CACHE_ENTRY_BYTES * len(entries)
        self._cached_bytes += sum(map(len, itertools.chain(entries, entries.values())))
        if self._cached_bytes > _CACHE_BYTES:
            while self._cached_bytes > 0.8 * _CACHE_BYTES:
                fragment, ids = self._cache.popitem()
                self._cached_bytes -= _CACHE_ENTRY_BYTES + len(fragment) + len(ids)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over adjacent byte pairs that is true where a token is guaranteed to end."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_word_end = (before != _SPACE) & (after == _SPACE)
    multibyte_ends = np.flatnonzero(is_word_end & (before == _WIDE))
    is_word_end[multibyte_ends] = ~np.isin(
        data[multibyte_ends - 1], _UNICODE_SPACE_PENULTIMATE_BYTES
    )
    return is_word_end | (before == _LETTER) & (after == _SIGN)
