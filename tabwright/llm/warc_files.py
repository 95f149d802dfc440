"""Build, read and write WARC records (ISO 28500) stored in a binary column."""

from __future__ import annotations

import gzip
import re
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby
from string import ascii_uppercase, digits
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.storage import HadoopFiles

VERSION = "WARC/1.1"
# A declared length above this limit is treated as corrupt, so the reader does not buffer up to it.
MAX_RECORD_BYTES = 256 * 1024 * 1024

RECORD_SEPARATOR = b"\r\n\r\n"
_RECORD_PREFIX = b"WARC/1."
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_BATCH_BYTES = 4 * 1024 * 1024
_GZIP_LEVEL = 6


def sha1_digest(content: Column) -> Column:
    """Return a labelled digest in the format crawlers use: ``sha1:`` followed by 32 Base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        segments = [
            F.lpad(F.conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        ]
        return F.translate(
            F.concat(*segments),
            digits + ascii_uppercase[:22],
            ascii_uppercase + "234567",
        )

    # Bind the hash to a lambda argument with transform() so it is computed once for all four segments.
    return F.concat(
        F.lit("sha1:"), F.transform(F.array(F.sha1(content)), hex_to_base32)[0]
    )


def record_id(*key_cols: Column) -> Column:
    """Derive a deterministic record id from the given columns, so that task retries produce the same id."""
    digest = F.sha1(F.concat_ws("\n", *key_cols))
    return F.regexp_replace(
        digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-a$4-$5>"
    )


def warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """A record of a binary block. Null fields are left out, and ``Content-Length`` is added."""
    headers = {**fields, "Content-Length": F.length(block)}
    lines = [
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "))
        for name, value in headers.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(VERSION), *lines).cast("binary"),
        F.lit(RECORD_SEPARATOR),
        block,
    )


def block_bounds(record: bytes) -> tuple[int, int] | None:
    """Return the start and declared end offsets of a record's block, or None if it has no valid header."""
    start = record.find(RECORD_SEPARATOR) + len(RECORD_SEPARATOR)
    length_match = (
        _CONTENT_LENGTH.search(record, 0, start)
        if record.startswith(_RECORD_PREFIX)
        else None
    )
    return (start, start + int(length_match[1])) if length_match else None


def write_warc(
    records: DataFrame, output_dir: str, *partition_cols: str, compression: str = "gzip"
) -> None:
    """Write the ``record`` column as WARC files, partitioned by ``partition_cols``.

    ``gzip`` writes ``.warc.gz`` files with each record compressed separately, as the standard
    recommends, to allow random access by offset. ``none`` writes ``.warc`` files.
    Null records are skipped. ``output_dir`` must not exist, and appears only after all files are written.
    """
    if compression == "gzip":
        content = F.arrow_udf(_gzip_members, "binary")("record")
        line_sep = "\0"
        extension = ".warc.gz"
    elif compression == "none":
        content = F.col("record")
        line_sep = RECORD_SEPARATOR.decode()
        extension = ".warc"
    else:
        raise ValueError(
            f"The compression must be 'gzip' or 'none', not {compression!r}."
        )
    fs = HadoopFiles(records.sparkSession)
    output_dir = output_dir.rstrip("/")
    fs.require_absent(output_dir)
    parent, slash, _ = output_dir.rpartition("/")
    staging_dir = f"{parent}{slash}_draft-{uuid4().hex}"

    # The text sink writes string bytes unchanged, even if they are not valid UTF-8.
    output_df = records.filter(F.col("record").isNotNull()).select(
        *partition_cols, content.cast("string")
    )
    output_df.write.partitionBy(list(partition_cols)).text(
        staging_dir, compression="none", lineSep=line_sep
    )
    paths = [staging_dir]
    for prefix in [*(f"{name}=" for name in partition_cols), "part-"]:
        paths = [
            f"{path}/{name}"
            for path in paths
            for name in fs.names_in(path)
            if name.startswith(prefix)
        ]
    for part_file in paths:
        fs.publish(part_file, part_file.removesuffix(".txt") + extension)
    fs.publish(staging_dir, output_dir)


def _gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record as a gzip member, dropping the final zero byte that the sink restores as its line separator."""

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record + RECORD_SEPARATOR, _GZIP_LEVEL, mtime=0)
        # The last byte is the high byte of the uncompressed size. It is nonzero from 16 MB up, so append an empty member.
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    return pa.array(map(compress_record, records.to_pylist()), pa.binary())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into ``file`` and ``record`` columns, inferring compression from the file extension.

    Files are streamed, so they can be of any size. A malformed or incomplete fragment is returned as
    its own row, and reading resumes at the next record. Large uncompressed files are split across
    tasks. A record containing a nested archive must not span input splits, so compress such files.
    """
    fragments_df = spark.read.text(
        path,
        lineSep=(RECORD_SEPARATOR + _RECORD_PREFIX).decode(),
        recursiveFileLookup=True,
    )
    with_metadata_df = fragments_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    return with_metadata_df.mapInArrow(_records, "file string, record binary")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    file_paths, records, batch_bytes = [], [], 0
    for (file_path, offset), split_rows in groupby(rows, key=lambda row: row[:2]):
        for record in _reassemble_records(
            _restore_record_prefixes(
                (row[2] for row in split_rows), starts_file=offset == 0
            )
        ):
            file_paths.append(file_path)
            records.append(record)
            if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
                yield pa.record_batch({"file": file_paths, "record": records})
                file_paths, records, batch_bytes = [], [], 0
    if records:
        yield pa.record_batch({"file": file_paths, "record": records})


def _restore_record_prefixes(
    fragments: Iterator[bytes], starts_file: bool
) -> Iterator[bytes]:
    """Restore the prefix stripped with the delimiter. Split again, as the reader can miss a delimiter at a buffer boundary."""
    for i, fragment in enumerate(
        part
        for fragment in fragments
        for part in fragment.split(RECORD_SEPARATOR + _RECORD_PREFIX)
    ):
        if i or not starts_file:
            yield _RECORD_PREFIX + fragment
        elif fragment.strip():
            yield fragment


def _reassemble_records(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Merge fragments into records using ``Content-Length``, since a block may itself contain the record delimiter."""
    buffer: deque[bytes] = deque()

    def ensure_buffered(count: int) -> bool:
        if len(buffer) < count and (fragment := next(fragments, None)) is not None:
            buffer.append(fragment)
        return len(buffer) >= count

    while ensure_buffered(1):
        # If the block starts with a nested record, the split also consumed the outer header's terminator.
        _, end = (
            block_bounds(buffer[0])
            or block_bounds(buffer[0] + RECORD_SEPARATOR)
            or (0, 0)
        )
        count, size = 1, len(buffer[0])
        while size < end <= MAX_RECORD_BYTES and ensure_buffered(count + 1):
            count, size = count + 1, size + len(RECORD_SEPARATOR) + len(buffer[count])
        excess_bytes = size - end
        if (
            end
            and excess_bytes >= 0
            and not buffer[count - 1][len(buffer[count - 1]) - excess_bytes :].strip()
        ):
            yield RECORD_SEPARATOR.join([buffer.popleft() for _ in range(count)])[:end]
        else:
            yield buffer.popleft()
