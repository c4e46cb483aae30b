"""Tokenize a block of texts into flat arrays of words."""

import string
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Matches the seed of Spark's built-in `xxhash64`.
HASH_SEED = 42


def _build_translation_table(separators: str) -> bytes:
    source = string.ascii_uppercase + separators
    return bytes.maketrans(
        source.encode(), string.ascii_lowercase.ljust(len(source)).encode()
    )


# Byte translation tables that lowercase ASCII letters and replace word separators with spaces.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A flat, ordered array of words, where text `n` spans `values[bounds[n]:bounds[n + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        encoded = self.values.dictionary_encode()
        return hash_texts(encoded.dictionary)[encoded.indices.to_numpy()]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the space-separated phrase for each start index and length in words."""
        words = self.values.take(concat_ranges(starts, lengths))
        grouped = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words)
        return pc.binary_join(grouped, pa.scalar(" ", words.type))


def split_words(texts: pa.Array, translation: bytes) -> TokenizedTexts:
    """Tokenize texts with `WHITESPACE_TRANSLATION` or `PUNCTUATION_TRANSLATION`; nulls not allowed."""
    content, offsets = texts_to_bytes(texts)
    tokens = pc.ascii_split_whitespace(
        texts_from_bytes(content.translate(translation), offsets)
    )
    values = tokens.flatten()
    bounds = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(values).to_numpy() > 0
    return TokenizedTexts(
        values.filter(is_word),
        bounds - np.searchsorted(np.flatnonzero(~is_word), bounds),
    )


def texts_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, content = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def texts_from_bytes(content: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of `texts_to_bytes`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(content)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(texts)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets, from 0 to the total length."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
