"""Write web pages as WARC archives (ISO 28500) and read them back, tolerating corruption.

Archives are represented as a DataFrame of *pieces*: the file name (`archive`), the file `size` and a byte
range (`content`). A file's pieces are consecutive within one partition, and bytes beyond its size are ignored.
Tasks hash them in a single streaming pass, so an audit never buffers a whole file, even a corrupt one. All
file I/O goes through Spark, so any file system that Spark can access is supported.
"""

import gzip
import re
import zlib
from collections.abc import Generator, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice, pairwise
from typing import Any, NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    sha2,
    url_decode,
    xxhash64,
)

from bellsift.operators.frames import union_by_name
from bellsift.runtime.folders import Folder, TemporaryFolder

TARGET_ARCHIVE_BYTES = 16 << 20
PIECE_COLUMNS = ("archive", "size", "content")

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_MAGIC_PATTERN = re.compile(_GZIP_MAGIC + b"|" + re.escape(_WARC_MAGIC))
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(rb"WARC/1\.\d\r\n((?:[^\r\n]++\r\n)*+)\r\n")
_PARTIAL_HEADER_PATTERN = re.compile(rb"(?:[^\r\n]++\r\n)*+[^\r\n]*+\r?")
_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 4 << 20
_ROWS_PER_BATCH = 1024
# This codec stops Spark's text reader from decompressing a file or splitting it across tasks.
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    headers: dict[str, str]
    block: bytes


class Extent(NamedTuple):
    """The byte range and hash of one record or gzip member. `records` is empty for unreadable ranges."""

    offset: int
    length: int
    sha256: bytes
    records: list[Record]


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: str,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> None:
    """Write pages (`page_id`, `url`, `html`) as `.warc.gz` files with about `archive_bytes` of HTML each.

    Each page becomes a resource record in its own gzip member, dated `captured_at` (ISO 8601). Output is
    deterministic. Null HTML becomes an empty block and a null URL is omitted from the header. Rows are not
    deduplicated. Other columns are ignored. Existing files are never overwritten.
    """
    spark = pages_df.sparkSession
    num_archives = (
        pages_df.agg(F.sum(octet_length("html"))).first()[0] or 0
    ) // archive_bytes + 1
    members_df = pages_df.select(
        pmod(xxhash64("page_id"), lit(num_archives)).cast("int").alias("archive"),
        "page_id",
        _gzip_without_last_byte(_build_resource_record(captured_at))
        .cast("string")
        .alias("value"),
    )
    partitioned_df = members_df.repartitionById(num_archives, "archive")
    sorted_df = partitioned_df.sortWithinPartitions("archive", "page_id", "value").drop(
        "page_id"
    )
    target = Folder(spark, folder)
    staging = TemporaryFolder(spark, folder)
    try:
        # Spark's text writer passes bytes through unchanged, and the line separator restores each member's last byte.
        sorted_df.write.partitionBy("archive").text(
            f"{staging.path}/files", compression="none", lineSep="\0"
        )
        staged_path = staging.path.removeprefix(f"{folder}/") + "/files"
        for partition in list(target.names(staged_path, "archive=*")):
            (part_file,) = target.names(f"{staged_path}/{partition}", "part-*")
            target.move(
                f"{staged_path}/{partition}/{part_file}",
                f"pages-{int(partition.removeprefix('archive=')):05d}.warc.gz",
            )
    finally:
        staging.remove()


def _build_resource_record(captured_at: str) -> Column:
    html = coalesce("html", lit(""))
    record_id = md5(concat_ws(" ", "page_id", "url", lit(captured_at)))
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": regexp_replace(
            record_id, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        ),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": replace(
            replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(html, 256)),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(html).cast("string"),
    }
    header_lines = (concat(lit(f"{field}: "), value) for field, value in fields.items())
    return concat_ws(
        "\r\n", lit("WARC/1.1"), *header_lines, lit(""), html, lit("\r\n")
    ).cast("binary")


def _gzip_without_last_byte(record: Column) -> Column:
    """Gzip a record and drop the last byte (the size's high byte), appending an empty member first if it is nonzero."""

    @arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        members = (
            gzip.compress(record.as_buffer(), compresslevel=1, mtime=0)
            for record in records
        )
        zero_terminated = (
            member + _EMPTY_GZIP_MEMBER if member[-1] else member for member in members
        )
        return pa.array([member[:-1] for member in zero_terminated], pa.binary())

    return compress(record)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's `.warc` and `.warc.gz` files as pieces. The result must not be shuffled.

    `archive` is the path relative to the folder. A piece is about one record, or some ten kilobytes of a large
    gzip member. Spark skips names starting with `.` or `_`. It also strips a leading byte order mark, which
    shows up as three unreadable bytes at the end of the file. A folder without archives returns no rows.
    """
    # This config key differs between Hadoop's plain and shaded builds.
    extension_key = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION
    folder_depth = (
        urlsplit(quote(Folder(spark, folder).qualified_path, safe="/:"))
        .path.rstrip("/")
        .count("/")
    )
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{folder_depth}}}/", ""
    )
    archive = url_decode(replace(relative_path, lit("+"), lit("%2B")))

    def read_pieces(pattern: str, extension: str, separator: bytes) -> DataFrame:
        options = {
            "io.compression.codecs": _PASSTHROUGH_CODEC,
            extension_key: extension,
            "encoding": "ISO-8859-1",
        }
        reader = spark.read.options(
            **options, pathGlobFilter=pattern, recursiveFileLookup=True
        )
        lines_df = reader.text(folder, lineSep=separator.decode("latin-1"))
        content = concat(col("value").cast("binary"), lit(separator))
        return lines_df.select(archive, "_metadata.file_size", content).toDF(
            *PIECE_COLUMNS
        )

    return union_by_name(
        [
            read_pieces("*.warc", ".warc", _WARC_MAGIC),
            read_pieces("*.warc.gz", ".gz", _GZIP_MAGIC[:2]),
        ]
    )


def read_records(pieces_df: DataFrame) -> DataFrame:
    """Return one row per record: `archive`, the `offset` and `length` of its extent, `headers` and `block`.

    Each unreadable byte range produces one row with null headers and block. Other columns are ignored.
    Records are emitted only once validated, so a task buffers the declared content length or a whole gzip member.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for archive, content in iter_files(batches):
            for offset, length, _, records in iter_extents(content, with_blocks=True):
                for headers, block in records or [(None, None)]:
                    yield archive, offset, length, headers, block

    schema = "archive string, offset bigint, length bigint, headers map<string, string>, block binary"
    return pieces_df.select(*PIECE_COLUMNS).mapInArrow(
        lambda batches: to_record_batches(iter_rows(batches), _RECORD_SCHEMA), schema
    )


def iter_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the name and byte stream of each file in a partition. A null name, size or content is treated as empty."""
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in PIECE_COLUMNS))
    )
    for (archive, size), pieces in groupby(rows, lambda row: row[:2]):
        yield archive or "", _take_bytes(
            (content or b"" for *_, content in pieces), size or 0
        )


def _take_bytes(pieces: Iterable[bytes], size: int) -> Iterator[bytes]:
    for piece in pieces:
        yield piece[: max(size, 0)]
        size -= len(piece)


def to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to Arrow record batches for `mapInArrow` output."""
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch_rows)], schema)


# A reader coroutine receives bytes until it returns its records and unconsumed bytes, or raises one of these errors.
_Reader = Generator[None, bytes, tuple[list[Record], bytes]]
_PARSE_ERRORS = (ValueError, zlib.error)


class _ParseAttempt(NamedTuple):
    """A reader started at `offset`, with the pending extent count then (`held`) and any unreadable gap `before` it."""

    reader: _Reader
    offset: int
    digest: Any
    held: int
    before: list[Extent]


def iter_extents(
    pieces: Iterable[bytes], with_blocks: bool = False
) -> Iterator[Extent]:
    """Split a file into extents that cover every byte exactly once, resuming at the next valid record after corruption.

    A reader starts at every candidate record offset, and all active readers receive each chunk. A successful
    reader supersedes those started after it, while a failed one leaves their results intact. While a reader
    follows an incorrect length, only the headers and hashes of later records are therefore buffered. Without
    `with_blocks`, each extent contains only its first record, with an empty block.
    """
    attempts: list[_ParseAttempt] = []
    pending: list[Extent] = []
    offset, gap_start, gap_digest = 0, 0, sha256()

    def get_unreadable_extents() -> list[Extent]:
        return (
            [Extent(gap_start, offset - gap_start, gap_digest.digest(), [])]
            if gap_start < offset
            else []
        )

    for chunk in _split_at_magic_bytes(pieces):
        if _MAGIC_PATTERN.match(chunk):
            reader = _prime_reader(
                (
                    _read_gzip_member
                    if chunk.startswith(_GZIP_MAGIC)
                    else _read_plain_record
                )(with_blocks)
            )
            attempts.append(
                _ParseAttempt(
                    reader,
                    offset,
                    gap_digest if gap_start == offset else sha256(),
                    len(pending),
                    get_unreadable_extents(),
                )
            )
        attempts, completed, (records, remainder) = _advance_attempts(attempts, chunk)
        offset += len(chunk)
        for digest in {attempt.digest for attempt in attempts} | (
            set() if completed else {gap_digest}
        ):
            digest.update(chunk)
        if completed:
            completed.digest.update(chunk[: len(chunk) - len(remainder)])
            gap_start, gap_digest = offset - len(remainder), sha256(remainder)
            pending[completed.held :] = completed.before
            _append_extent(
                pending,
                Extent(
                    completed.offset,
                    gap_start - completed.offset,
                    completed.digest.digest(),
                    records,
                ),
            )
        if not attempts:
            yield from pending[:-1]
            del pending[:-1]
    yield from pending + get_unreadable_extents()


def _append_extent(pending: list[Extent], extent: Extent) -> None:
    """Append an extent, merging an empty gzip member into the preceding extent."""
    if pending and not extent.records:
        last = pending.pop()
        extent = last._replace(
            length=last.length + extent.length,
            sha256=sha256(last.sha256 + extent.sha256).digest(),
        )
    pending.append(extent)


def _advance_attempts(
    attempts: list[_ParseAttempt], chunk: bytes
) -> tuple[list[_ParseAttempt], _ParseAttempt | None, tuple]:
    """Feed a chunk to the attempts. Return those still active, the first to complete (if any), and its result."""
    active_attempts = []
    for attempt in attempts:
        try:
            if result := _feed_reader(attempt.reader, chunk):
                return active_attempts, attempt, result
        except _PARSE_ERRORS:
            continue
        active_attempts.append(attempt)
    return active_attempts, None, ([], b"")


def _split_at_magic_bytes(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Split a byte stream into bounded-size chunks, starting a new chunk at every gzip or WARC magic sequence."""
    buffer = b""
    parts = (
        piece[start : start + _CHUNK_BYTES]
        for piece in pieces
        for start in range(0, len(piece), _CHUNK_BYTES)
    )
    while (part := next(parts, b"")) or buffer:
        buffer += part
        if len(buffer) >= _CHUNK_BYTES or not part:
            stop = len(buffer) - len(_WARC_MAGIC) if part else len(buffer)
            starts = [match.start() for match in _MAGIC_PATTERN.finditer(buffer, 1)]
            # A chunk must not end partway through its leading magic bytes.
            stop = min(
                [
                    stop,
                    *(
                        start
                        for start in starts[-5:]
                        if part and start + len(_WARC_MAGIC) > stop
                    ),
                ]
            )
            yield from (
                buffer[low:high]
                for low, high in pairwise(
                    [0, *(offset for offset in starts if offset < stop), stop]
                )
            )
            buffer = buffer[stop:]


def _prime_reader(reader: _Reader) -> _Reader:
    next(reader)
    return reader


def _feed_reader(reader: _Reader, data: bytes) -> tuple[list[Record], bytes] | None:
    try:
        return reader.send(data)
    except StopIteration as exc:
        return exc.value


def _read_plain_record(with_blocks: bool) -> _Reader:
    """Read one uncompressed record."""
    data = yield
    while not (header_match := _HEADER_PATTERN.match(data)):
        if len(data) > _MAX_HEADER_BYTES or not _PARTIAL_HEADER_PATTERN.fullmatch(data):
            raise ValueError("no header")
        data += yield
    lines = re.sub(r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise ValueError("no length")
    remaining = int(headers["content-length"])
    data = data[header_match.end() :]
    block_parts = []
    while remaining:
        data = data or (yield)
        if with_blocks:
            block_parts.append(data[:remaining])
        data, remaining = data[remaining:], max(remaining - len(data), 0)
    while len(data) < len(_BLANK_LINE):
        data += yield
    if not data.startswith(_BLANK_LINE):
        raise ValueError("wrong length")
    return [Record(headers, b"".join(block_parts))], data[len(_BLANK_LINE) :]


def _read_gzip_member(with_blocks: bool) -> _Reader:
    """Read one gzip member, which must have a valid checksum and contain only complete records."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    records = []
    record_reader = None
    while not decompressor.eof:
        data = decompressor.decompress(
            decompressor.unconsumed_tail or (yield), _CHUNK_BYTES
        )
        while data:
            record_reader = record_reader or _prime_reader(
                _read_plain_record(with_blocks)
            )
            parsed_records, data = _feed_reader(record_reader, data) or ([], b"")
            if parsed_records:
                record_reader = None
                records += parsed_records if with_blocks or not records else []
    if record_reader:
        raise ValueError("a record is cut off")
    return records, decompressor.unused_data
