"""Split text into words on ASCII whitespace for the deduplication operators."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim

from accesslake.llm.arrays import binary_column, flat_bytes, lengths_to_offsets

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to a single space and trim. Null becomes an empty string."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return trim(regexp_replace(coalesce(text, lit("")), whitespace_pattern, " "))


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts. `offsets[i]` counts the words before text i."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, text_offsets = flat_bytes(texts)
        in_word = _is_word_byte(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_column(
            self.data[_is_word_byte(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
