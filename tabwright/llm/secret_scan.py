"""Detect credentials in text using regex patterns and randomness tests on long tokens.

The patterns are ``assign`` (a value assigned to a name like "password"), ``access`` (a cloud access key
id) and ``hex``. Every long token also goes through the tests in ``randomness`` and is flagged as a secret
if it is indistinguishable from a random string. The tests have less power on short tokens, which leads to
more false positives. The p-value threshold is therefore calibrated per encoding and length bucket, using
all of the corpus's tokens in that stratum, to control the false discovery rate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tabwright.llm.randomness import (
    run_randomness_tests,
    combine_p_values,
    infer_encoding,
)
from tabwright.llm.words import map_text_batches, text_or_empty
from tabwright.sources.storage import materialize

SECRET_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
MIN_TOKEN_LENGTH = 20

FALSE_DISCOVERY_RATE = 0.05
# Candidate thresholds. All tokens at or above the last one are assumed to be random.
P_VALUE_THRESHOLDS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5)

_TOKEN_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
_TOKEN_PART_PATTERN = rf"[A-Za-z0-9]{{{MIN_TOKEN_LENGTH},}}"
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "p_value": pa.float64(),
            "token": pa.int64(),
        }
    )
)


class SecretScan:
    """Finds the secrets in each row of ``docs`` as zero-based, end-exclusive spans of code points.

    Null text has no secrets. Spans of different kinds may overlap. A token flagged by the randomness tests has
    the kind ``random_<encoding>``; inside a pattern match, it distinguishes a real key from a placeholder.
    Results never contain the secret values. Every row is scanned in full, even if its id is null or duplicated.
    Other columns are ignored, and empty input produces no findings.

    Attributes:
        pass_marks: The minimum p-value for a token to count as a secret, by encoding and length bucket.
    """

    def __init__(
        self, docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
    ) -> None:
        self._scanned = materialize(
            docs.select("doc_id", _findings_column().alias("findings"))
        )
        self.pass_marks = _select_thresholds(self._scanned, false_discovery_rate)

    def spans(self) -> DataFrame:
        """Return one row per secret: ``doc_id``, ``kind``, ``start``, ``end`` and, for random tokens, ``p_value``."""
        return self._scanned.select(
            "doc_id", F.inline(self._secrets(F.col("findings")))
        ).drop("token")

    def report(self) -> DataFrame:
        """Summarize each input row: counts per pattern, ``base_sha256``, all ``spans`` and the ``n_random`` token count.

        Spans are formatted as ``kind:start:end``, sorted by start and then in ``SECRET_PATTERNS`` order, and joined
        with commas. ``base_sha256`` is the digest of that string for the pattern matches only.
        """

        def format_spans(spans: Column) -> Column:
            return F.array_join(
                F.transform(
                    spans,
                    lambda span: F.concat_ws(":", span.kind, span.start, span.end),
                ),
                ",",
            )

        def filter_by_kind(*kinds: str) -> Column:
            return F.filter("secrets", lambda span: span.kind.isin(*kinds))

        return self._scanned.select(
            "doc_id", self._secrets(F.col("findings")).alias("secrets")
        ).select(
            "doc_id",
            *[
                F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in SECRET_PATTERNS
            ],
            F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("secrets")).alias("spans"),
            (F.size("secrets") - F.size(filter_by_kind(*SECRET_PATTERNS)))
            .cast("bigint")
            .alias("n_random"),
        )

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each secret, or run of overlapping secrets, with ``mask`` in the scanned corpus or a subset of it."""
        text = text_or_empty()

        def mask_span(acc: Column, span: Column) -> Column:
            segment = F.concat(
                text.substr(acc.end + 1, span.start - acc.end), F.lit(mask)
            )
            redacted = F.concat(
                acc.text, F.when(span.start >= acc.end, segment).otherwise("")
            )
            return F.struct(
                redacted.alias("text"), F.greatest(acc.end, span.end).alias("end")
            )

        def append_remainder(acc: Column) -> Column:
            return F.when(
                F.col("text").isNotNull(),
                F.concat(acc.text, F.substr(text, acc.end + 1)),
            )

        initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
        return docs.withColumn(
            "text",
            F.aggregate(
                self._secrets(_findings_column()), initial, mask_span, append_remainder
            ),
        )

    def _secrets(self, findings: Column) -> Column:
        entries = [F.lit(part) for entry in self.pass_marks.items() for part in entry]
        thresholds = F.create_map(*entries).cast("map<string, double>")
        return F.filter(
            findings,
            lambda finding: F.coalesce(
                finding.p_value >= thresholds[_stratum(finding)], F.lit(True)
            ),
        )


def _stratum(finding: Column) -> Column:
    """Build the stratum key from the encoding and length bucket (two per doubling), giving at most a few hundred keys."""
    return F.concat_ws(
        "/", finding.kind, F.floor(2 * F.log2(finding.end - finding.start))
    )


def _select_thresholds(
    scanned_df: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Select the lowest p-value threshold per stratum that meets the target false discovery rate.

    Random tokens have uniform p-values, so the count in the upper half estimates how many of them reach any
    threshold (Storey, 2002). Any excess is counted as false positives. The estimate is padded by two standard
    deviations so that sampling noise alone does not raise a threshold. Duplicate tokens are counted once.
    """
    finding = F.col("found")
    tested_df = scanned_df.select(F.explode("findings").alias("found")).where(
        finding.p_value.isNotNull()
    )
    tokens_df = tested_df.select(
        _stratum(finding).alias("stratum"), "found.token", "found.p_value"
    ).distinct()
    candidates_df = tokens_df.withColumn(
        "mark", F.explode(F.lit(list(P_VALUE_THRESHOLDS)))
    )
    tail_counts_df = candidates_df.groupBy("stratum", "mark").agg(
        F.count_if(F.col("p_value") >= F.col("mark")).alias("passing"),
        F.count_if(F.col("p_value") >= P_VALUE_THRESHOLDS[-1]).alias("top"),
    )
    estimated_random = (
        (F.col("top") + 2 * F.sqrt(F.col("top") + 1))
        * (1 - F.col("mark"))
        / (1 - P_VALUE_THRESHOLDS[-1])
    )
    eligible_df = tail_counts_df.where(
        estimated_random >= (1 - false_discovery_rate) * F.col("passing")
    )
    return dict(eligible_df.groupBy("stratum").agg(F.min("mark")).collect())


def _findings_column() -> Column:
    return map_text_batches(_scan_texts, from_arrow_type(_FINDINGS_TYPE))


def _scan_texts(texts: pa.Array) -> pa.Array:
    """Prefilter with Arrow's linear-time regex engine, then extract findings from only the few texts that match."""
    findings: list[list[dict]] = [[] for _ in range(len(texts))]
    for kind, pattern in [*SECRET_PATTERNS.items(), (None, _TOKEN_PATTERN)]:
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            text = texts[index].as_py()
            findings[index] += (
                _find_pattern_matches(text, kind) if kind else _find_random_tokens(text)
            )
    return pa.array(
        [sorted(spans, key=lambda span: span["start"]) for spans in findings],
        _FINDINGS_TYPE,
    )


def _find_pattern_matches(text: str, kind: str) -> Iterator[dict]:
    for match in re.finditer(SECRET_PATTERNS[kind], text, re.ASCII):
        if not match.groups() or len(match[1]) >= MIN_ASSIGNED_LENGTH:
            yield {"kind": kind, "start": match.start(), "end": match.end()}


def _find_random_tokens(text: str) -> Iterator[dict]:
    """Yield random-looking tokens. If a token fails, test its parts, as a key may follow a prefix or be in a path."""

    def evaluate_match(match: re.Match) -> list[dict]:
        encoding = infer_encoding(match[0])
        if (
            encoding is None
            or (p_value := combine_p_values(run_randomness_tests(match[0], encoding)))
            < P_VALUE_THRESHOLDS[0]
        ):
            return []
        span = {
            "kind": f"random_{encoding}",
            "start": match.start(),
            "end": match.end(),
        }
        return [
            span
            | {
                "p_value": p_value,
                "token": xxhash.xxh3_64_intdigest(match[0].encode()) >> 1,
            }
        ]

    for token in re.finditer(_TOKEN_PATTERN, text):
        parts = (
            ()
            if token[0].isalnum()
            else re.compile(_TOKEN_PART_PATTERN).finditer(text, *token.span())
        )
        yield from evaluate_match(token) or [
            finding for part in parts for finding in evaluate_match(part)
        ]
