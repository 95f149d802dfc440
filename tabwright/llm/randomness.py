"""Statistical tests for whether a string was drawn uniformly at random from an encoding's alphabet."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Alphabets used by keys and tokens, split into character classes and ordered from smallest to largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding whose alphabet covers the token, or None if there is none.

    A single-case encoding only matches tokens that contain both letters and digits. A plain word or number
    is therefore tested against a larger alphabet, where its missing character classes mark it as non-random.
    """
    token_chars = set(token)
    for name, char_classes in ENCODINGS.items():
        if token_chars <= set("".join(char_classes)) and (
            len(char_classes) > 2 or not any(map(token_chars.isdisjoint, char_classes))
        ):
            return name
    return None


def run_randomness_tests(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis that the token is a random string of its length."""
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes).encode()
    symbols = np.frombuffer(
        token.encode().translate(
            bytes.maketrans(alphabet, bytes(range(len(alphabet))))
        ),
        np.uint8,
    )
    length = len(symbols)
    alphabet_size = len(alphabet)

    counts = np.bincount(symbols, minlength=alphabet_size)
    class_sizes = np.array([len(chars) for chars in char_classes])
    observed = np.add.reduceat(counts, np.cumsum(class_sizes) - class_sizes)
    expected = length * class_sizes / alphabet_size

    # Standardize the symbols to mean 0 and variance 1, which puts half of the alphabet above 0.
    z_scores = (symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    lag_products = z_scores[1:] * z_scores[:-1]
    return {
        "uniformity": _uniformity_p_value(
            float(np.square(counts).sum()) * alphabet_size / length - length,
            length,
            alphabet_size,
        ),
        "classes": _chi_squared_p_value(
            float((np.square(observed - expected) / expected).sum()),
            len(char_classes) - 1,
        ),
        "runs": _normal_two_sided_p_value(
            np.sign(lag_products).sum() / math.sqrt(length - 1)
        ),
        "serial_correlation": _normal_two_sided_p_value(
            lag_products.sum() / math.sqrt(length - 1)
        ),
    }


def combine_p_values(p_values: dict[str, float]) -> float:
    """Combine p-values with Fisher's method. The result is roughly uniform for random strings and near 0 otherwise."""
    neg_log_sum = -sum(math.log(max(p, 1e-300)) for p in p_values.values())
    return math.exp(-neg_log_sum) * sum(
        neg_log_sum**power / math.factorial(power) for power in range(len(p_values))
    )


def _normal_two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _chi_squared_p_value(statistic: float, dof: float) -> float:
    """Return the upper-tail p-value using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return (
        math.erfc(
            ((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance)
            / math.sqrt(2 * variance)
        )
        / 2
    )


def _uniformity_p_value(statistic: float, length: int, alphabet_size: int) -> float:
    """Return a p-value by matching three exact moments, as tokens are too short for the standard chi-squared test."""
    variance = 2 * (alphabet_size - 1) * (length - 1) / length
    third_moment = (
        4
        * (alphabet_size - 1)
        * (length - 1)
        * (alphabet_size + 2 * length - 6)
        / length**2
    )
    dof = 8 * variance**3 / third_moment**2
    return _chi_squared_p_value(
        dof + (statistic - alphabet_size + 1) * math.sqrt(2 * dof / variance), dof
    )
