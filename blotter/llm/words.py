"""Tokenize batches of text into hashed words and n-grams.

Words are represented by 64-bit hashes. Each distinct word is hashed once per batch, and all later
operations are vectorized.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from blotter.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    slice_by_bytes,
    row_sums,
)

MAX_BATCH_BYTES = 2 * 1024 * 1024
# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ASCII_SEPARATORS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``codes`` lists the tokens in order as indices into ``spellings`` (the distinct strings) and
    ``vocabulary`` (their hashes).
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    spellings: pa.Array | None = None

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each token, truncating n-grams at the start of a text."""
        token_hashes = ngram_hashes = self.vocabulary[self.codes]
        text_starts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]
        for _ in range(n - 1):
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[text_starts] = 0
            ngram_hashes = prefix_hashes * HASH_MULTIPLIER + token_hashes
        return ngram_hashes


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no tokens."""
    return _tokenize(pc.ascii_lower(texts.fill_null("")))


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Apply NFKD, lowercase and split into alphanumeric tokens. Null texts produce no tokens."""
    texts = pc.utf8_lower(pc.utf8_normalize(texts.fill_null(""), "NFKD"))
    data, offsets = flatten_binary_array(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " "), np.uint8
    )
    cleaned = np.frombuffer(
        data.tobytes().translate(_ASCII_SEPARATORS_TO_SPACES), np.uint8
    )
    return _tokenize(to_binary_array(cleaned, offsets).view(pa.string()))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that passes it size-limited batches of valid UTF-8."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in slice_by_bytes(texts, MAX_BATCH_BYTES)]
        )

    # Mark the UDF nondeterministic so that filter pushdown cannot cause it to be evaluated twice.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda text: udf(make_valid_utf8(text))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    lengths = row_sums(is_nonempty, pc.list_value_length(tokens).to_numpy())
    return TokenizedTexts(
        hash_strings(encoded.dictionary),
        codes[is_nonempty],
        lengths,
        encoded.dictionary,
    )
