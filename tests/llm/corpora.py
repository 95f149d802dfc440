"""Small synthetic corpora for the tests."""

import random
import re
import string
from itertools import product

from pyspark.sql import functions as F

from tabwright.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
VOCABULARY = [
    "".join(parts)
    for parts in product(
        "bdgklmnprs", "aeiou", ("la", "ne", "rim", "dor", "kus", "ften")
    )
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two\tWORDS\n",
    "École ÉCOLE école KK İstanbul ΟΔΟΣ",
    "no break em\x85next\x1cunit",
    "😀 a😀b 漢字 \x00 nul",
    "again " * 30,
    "x" * 50_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "document",
        "size",
        "words",
        "score",
        "label",
        "categories",
        "weight",
        "copies",
        "block",
        "order",
    ),
    *(
        "component",
        "findings",
        "failures",
        "length",
        "record_id",
        "status",
        "_salt",
        "_slice",
        "odd.name",
    ),
)


def random_words(seed, length):
    """Return randomly sampled words, so that different seeds are unlikely to share a word sequence."""
    return random.Random(seed).choices(VOCABULARY, k=length)


def random_sentence(seed, length):
    return " ".join(random_words(seed, length))


def documents(spark, texts, ids=None, sources=None):
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal ones."""
    rows = zip(
        ids or range(len(texts)), texts, sources or [None] * len(texts), strict=True
    )
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df):
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
