"""Plain and normalized word tokenization.

Plain words are delimited by ASCII whitespace. Normalized words are delimited by any
non-alphanumeric ASCII character and have A-Z converted to lowercase.
"""

import re
import string
from bisect import bisect_left
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

_NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a text block. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Given a value for each distinct word, return the sequence of values for each text."""
        flat_values = values[self.ids]
        return [flat_values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Given a value for each distinct word, return the sum over the words of each text."""
        return np.array([text_values.sum() for text_values in self.by_text(values)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    bounds = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def blanked(data: bytes) -> bytes:
    """Lowercase A-Z in UTF-8 text and replace non-alphanumeric ASCII characters with spaces."""
    return data.translate(_NORMALIZATION_TABLE)


def normalized_words(text: Column) -> Column:
    """Return an array column of the text's normalized words."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_NORMALIZED_WORD_PATTERN), 0)


class NormalizedText:
    """Normalized words, each between single spaces, with an offset mapping to the original text."""

    def __init__(self, data: bytes):
        words = blanked(data).split()
        self._data = data
        self.n_words = len(words)
        self.text = b" ".join([b"", *words, b""]).decode()

    @cached_property
    def gaps(self) -> list[int]:
        """The offsets of the spaces in ``text``; word ``i`` follows space ``i``."""
        return [space.start() for space in re.finditer(" ", self.text)]

    def gap_from(self, offset: int) -> int:
        """Return the index in ``gaps`` of the first space at or after ``offset`` in ``text``."""
        return bisect_left(self.gaps, offset)

    @cached_property
    def _places(self) -> list[tuple[int, int]]:
        return [
            word.span()
            for word in re.finditer(_NORMALIZED_WORD_PATTERN, self._data.decode())
        ]

    def original_span(self, start_word: int, end_word: int) -> tuple[int, int]:
        """Map a half-open word range to its half-open code point range in the original text."""
        return self._places[start_word][0], self._places[end_word - 1][1]
