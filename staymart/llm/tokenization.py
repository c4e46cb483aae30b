"""Tokenize batches of text with a `tokenizers` definition, encoding each distinct word once."""

import os
import re
import string
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staymart.llm.words import texts_from_bytes, texts_to_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
# Word cache size limit, equivalent to about 100 MB per process.
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_CHARS = 32

_PROBE_TEXT = "It's 12  o'clock,\nZoë! \n\n\tDone ÉtÉ McCoy (no.\u00a03) "
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WHITE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_LETTERS = list(string.ascii_letters.encode())
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LATIN_LETTERS = [chr(code) for code in range(256) if _PLAIN_WORD.fullmatch(chr(code))]
_PUNCTUATION_BYTES = list(b",.;:!?")
_IS_DELIMITER_BYTE = bytes(
    code in (*_PUNCTUATION_BYTES, *b" \n") for code in range(256)
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition after validating that it encodes words independently."""
    definition = Path(path).read_text(encoding="utf-8")
    encoder = encoder_for(definition)
    probe = " ".join([_PROBE_TEXT, *encoder.special_strings])
    expected_ids = encoder.tokenizer.encode(probe, add_special_tokens=False).ids
    actual_ids, _ = encoder.encode(pa.array([probe]))
    if actual_ids.tolist() != expected_ids:
        raise ValueError(f"{path} makes tokens that depend on neighbouring words")
    return spark.sparkContext.broadcast(definition)


class WordEncoder:
    """A tokenizer with a per-word cache that does not truncate, pad or add special tokens.

    Pre-tokenizers never merge a visible character with trailing whitespace, or a letter with
    trailing sentence punctuation, so text can be split there and the parts encoded independently.
    Most parts repeat and are served from the cache.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        if self.tokenizer.pre_tokenizer is None:
            raise ValueError("the tokenizer must split texts into pre-tokens")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.special_strings = [token.content for token in added_tokens]
        self._model = self.tokenizer.model
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _LATIN_LETTERS
        }
        self._spellings[ord(" ")] = self._spelling(" a").removesuffix("a")
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        content, offsets = texts_to_bytes(texts)
        boundaries = _find_word_boundaries(content, offsets)
        words = texts_from_bytes(content, boundaries).dictionary_encode()
        encoded = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = texts_to_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        text_offsets = (
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_ID_DTYPE), text_offsets

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {
                word: ids for word, ids in zip(words, encoded) if ids is not None
            }
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            encoded[index] = array(
                TOKEN_ID_DTYPE.char, self._encode_new(word)
            ).tobytes()
            if len(word) <= MAX_CACHED_WORD_CHARS:
                self._known[word] = encoded[index]
        return encoded

    def _encode_new(self, word: str) -> list[int]:
        """Encode an uncached word.

        A plain word is a single pre-token, so it goes directly to the model at a third of the cost.
        """
        if _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _spelling(self, text: str) -> str:
        """Normalize and pre-tokenize `text` into the form the model receives."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(
            part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return WordEncoder(definition)


def _find_word_boundaries(content: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus guaranteed pre-token boundaries. Missing a boundary is safe."""
    positions = (
        np.flatnonzero(np.frombuffer(content.translate(_IS_DELIMITER_BYTE), bool)[2:])
        + 2
    )
    delimiter, prev, prev2 = (
        np.frombuffer(content, np.uint8)[positions - lag] for lag in range(3)
    )
    after_visible = np.where(
        prev < 0x80, prev > ord(" "), ~np.isin(prev2, _WHITE_SPACE_BYTES)
    )
    # All UTF-8 sequences with lead byte C3 are letters, except × and ÷.
    after_letter = np.isin(prev, _LETTERS) | (
        (prev2 == 0xC3) & ~np.isin(prev, (0x97, 0xB7))
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[positions] = np.where(
        np.isin(delimiter, _PUNCTUATION_BYTES), after_letter, after_visible
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
