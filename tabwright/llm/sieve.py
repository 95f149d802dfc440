"""A blocked Bloom filter built from native DataFrame operations, for prefiltering rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.sources.storage import materialize

# The filter has at most this many rows of two integers each, so it is safe to broadcast.
BLOOM_FILTER_WORDS = 2**21
BITS_PER_HASH = 3


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    hash_col: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep the rows whose 64-bit ``hash_col`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Each hash maps to a few bits of one 64-bit word. At ten keys per word, the false positive rate
    is about 5%. It rises with more keys, but there are never false negatives.
    Null hashes never match.
    """
    word_index = F.pmod(F.shiftright(hash_col, 6 * BITS_PER_HASH), F.lit(num_words))
    bit_positions = [
        f"int(shiftright(`{hash_col}`, {6 * i}) & 63)" for i in range(BITS_PER_HASH)
    ]
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = materialize(
        keys_df.groupBy(word_index.alias("_cell")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain).drop("_cell", "_bits")
