"""Word tokenization helpers: column expressions, and flat arrays for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# In Spark regexes, whitespace means the ASCII space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"

# Intermediate arrays are about 20 times the size of the input text, so tasks process texts in small chunks.
CHUNK_BYTES = 512 * 1024

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` without splitting any text. Empty input yields one empty slice."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
    )
    yield from map(slice, [0, *starts], [*starts, len(texts)])
    # Workers are reused across tasks, so the Arrow pool would otherwise retain the memory freed by each chunk.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[..., pa.Array],
    data_type: DataType | str,
    text: Column | str = "text",
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to the full texts and any extra columns, one chunk of rows at a time.

    Null texts are passed as empty strings.
    """

    def over_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunks(columns[0])
            ]
        )

    return F.arrow_udf(over_chunks, data_type)(text_or_empty(text), *extra_cols)


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    return np.unique(values, return_counts=True)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        vocabulary: The distinct words, so that string operations run once per distinct word.
        codes: The vocabulary index of each word.
        owners: The index of the text containing each word.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, consistent with ``WORD_PATTERN``."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build from one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_non_empty]
        return cls(
            encoded.dictionary,
            codes[is_non_empty],
            text_indices,
            np.bincount(text_indices, minlength=len(word_lists)),
        )

    def each(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return vocabulary_values.to_numpy(zero_copy_only=False)[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.bincount(self.owners, word_values, len(self.counts)).astype(np.int64)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.codes))

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct words as arrays of text indices, vocabulary codes and frequencies."""
        packed_keys, frequencies = value_counts(self.owners << 32 | self.codes)
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, frequencies

    def window_hashes(self, word_ids: np.ndarray, window_size: int) -> np.ndarray:
        """Hash the n-gram of ``window_size`` ids starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        hashes = mix_bits(word_ids)
        for offset in range(1, window_size):
            extended_hashes = mix_bits(hashes[:-offset] + word_ids[offset:])
            np.copyto(
                hashes[:-offset], extended_hashes, where=remaining[:-offset] > offset
            )
        return hashes
