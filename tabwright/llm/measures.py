"""Structural text metrics shared by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.words import TokenizedTexts

REPEAT_WINDOW = 5

METRICS = {
    "n_words": "words between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words within a run of five that the text has twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
    "n_punctuation": "ASCII punctuation characters",
    "n_digits": "ASCII digits",
    "n_letter_words": "words with a letter",
    "n_shouted_words": "words of two or more characters whose letters are all capitals",
    "n_stutters": "words that equal the word before",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "longest_word": "code points in the longest word",
}


def compute_text_metrics(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute all ``METRICS`` for a batch of texts. Comparisons are case-sensitive, and empty texts get all zeros."""
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    is_non_blank = pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]")
    line_text_indices, line_codes, _ = lines.distinct()
    n_lines = lines.total(lines.each(is_non_blank))
    n_distinct_lines = np.bincount(
        line_text_indices[is_non_blank.to_numpy(zero_copy_only=False)[line_codes]],
        minlength=len(texts),
    )

    text_indices, word_codes, frequencies = words.distinct()
    word_lengths = pc.utf8_length(words.vocabulary)

    def sum_over_words(vocabulary_values: pa.Array) -> np.ndarray:
        weighted_values = (
            vocabulary_values.to_numpy(zero_copy_only=False)[word_codes] * frequencies
        )
        return np.bincount(text_indices, weighted_values, len(texts)).astype(np.int64)

    def max_per_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts), np.int64)
        np.maximum.at(maxima, text_indices, values.astype(np.int64))
        return maxima

    def count_matching_chars(pattern: str) -> np.ndarray:
        return sum_over_words(pc.count_substring_regex(words.vocabulary, pattern))

    def count_matching_lines(pattern: str) -> np.ndarray:
        return lines.total(
            lines.each(pc.match_substring_regex(lines.vocabulary, pattern))
        )

    # Pack the text index into the key so that words only compare equal within the same text.
    text_word_keys = words.owners << 32 | words.codes
    return {
        "n_words": words.counts,
        "word_chars": sum_over_words(word_lengths),
        "n_symbols": count_matching_chars(r"[#*$%&|<>]"),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.total(_in_repeated_window(words, text_word_keys)),
        "n_lines": n_lines,
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣▪]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
        "n_punctuation": count_matching_chars("[[:punct:]]"),
        "n_digits": count_matching_chars("[0-9]"),
        "n_letter_words": sum_over_words(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_shouted_words": sum_over_words(
            pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(word_lengths, 1))
        ),
        "n_stutters": words.total(np.diff(text_word_keys, prepend=-1) == 0),
        "n_distinct_words": np.bincount(text_indices, minlength=len(texts)),
        "n_top_word": max_per_text(frequencies),
        "longest_word": max_per_text(word_lengths.to_numpy()[word_codes]),
    }


def _in_repeated_window(
    words: TokenizedTexts, text_word_keys: np.ndarray
) -> np.ndarray:
    window_starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    window_hashes = words.window_hashes(
        text_word_keys.astype(np.uint64), REPEAT_WINDOW
    )[window_starts]
    _, inverse_indices, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(text_word_keys), bool)
    is_repeated[
        np.add.outer(
            window_starts[counts[inverse_indices] > 1], np.arange(REPEAT_WINDOW)
        )
    ] = True
    return is_repeated
