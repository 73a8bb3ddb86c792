"""Write and read WARC archives (ISO 28500) that hold one gzip member per record."""

import base64
import datetime as dt
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from retailflow.llm import task_files
from retailflow.llm.batches import iter_rows, to_record_batches
from retailflow.llm.task_files import create, new_file_name, open_for_reading
from retailflow.operators.joins import salted_join
from retailflow.sources import files
from retailflow.sources.scratch import materialize

RECORD = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 31
_RECORD_END = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_READ_BYTES = 1 << 16
_LONGEST_HEADER = 1 << 24


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: dt.datetime | None = None,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`), with the HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id` is
    written as a response and the others as revisits without a payload. Rows tied for that ID are
    all responses, and null IDs sort lowest. Null HTML becomes an empty payload, a null URL becomes
    `about:blank`, and URL characters not allowed in a header are percent-encoded. Empty input
    produces no archives.
    """
    write_partition = partial(
        _write_partition,
        folder=task_files.prepare_folder(pages.sparkSession, folder),
        date=f"{(captured_at or dt.datetime.now()).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
    )
    records = _with_revisit_references(pages, min_revisit_bytes)
    task_files.commit_manifest(
        records.mapInArrow(write_partition, "file string, n_records long"), folder
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's archives into `RECORD` rows, with each archive read by a single task.

    Reads the files in the folder's manifest, or all `*.warc.gz` files if there is no manifest.
    Block and payload digests are verified while streaming, so with `payloads=False` a record of any
    size takes constant memory. A revisit reports the size and digest of the payload it refers to.
    A corrupt record yields a row with `error` set, and reading resumes at the next gzip member.
    """
    if task_files.has_manifest(spark, folder):
        path = F.concat(F.lit(f"{files.qualify_path(spark, folder)}/"), "file")
        archive_paths = task_files.read_manifest(spark, folder).select(
            path.alias("path")
        )
    else:
        reader = spark.read.options(
            pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        archive_paths = (
            reader.format("binaryFile").load(files.escape_glob(folder)).select("path")
        )
    read_partition = partial(_read_partition, payloads=payloads)
    return task_files.repartition_by_file(archive_paths).mapInArrow(
        read_partition, from_arrow_schema(RECORD)
    )


def read_records(source: BinaryIO, payloads: bool = True) -> Iterator[dict]:
    """Yield the records of one archive in order, each with the `offset` of its gzip member."""
    lookahead = b""
    while lookahead := lookahead or source.read(_READ_BYTES):
        offset = source.tell() - len(lookahead)
        member = _GzipMember(source, lookahead)
        try:
            record = _parse_record(io.BufferedReader(member), payloads)
            lookahead = member.read_beyond
        except (zlib.error, CorruptRecordError) as exc:
            record, lookahead = {"error": str(exc)}, _seek_next_member(
                source, offset + 1
            )
        yield record | {"offset": offset}


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with `payload` and, for duplicates, the original's ID in `refers_to`."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    is_dedupe_candidate = F.length("payload") >= min_revisit_bytes
    # Give small payloads a join key that never matches, to avoid skew from the many empty pages.
    join_key = F.when(is_dedupe_candidate, F.sha2("payload", 256)).otherwise(
        F.hex(F.xxhash64("page_id", "url"))
    )
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
    ).withColumn("key", join_key)
    originals = (
        keyed_pages.where(is_dedupe_candidate)
        .groupBy("key")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    originals = materialize(originals, "shared-payloads")
    joined = salted_join(
        keyed_pages, originals, "key", ["page_id"], "left", counted_in="copies"
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    return joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = iter_rows(batches)
    for file_index, first_page in enumerate(pages):
        file_name = new_file_name(file_index, ".warc.gz")
        record_count = 0
        with create(f"{folder}/{file_name}") as archive:
            for page in chain([first_page], pages):
                archive.write(
                    zlib.compress(_format_record(page, date), 3, _GZIP_FRAMING)
                )
                record_count += 1
                if archive.tell() >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, "n_records": record_count}]
        )


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (len(payload), payload if original_id is None else b"")
    )
    payload_digest = _labelled_digest(payload)
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": _labelled_digest(block),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, payload_digest)
        fields["Refers-To-Page-ID"] = original_id
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b%b" % (header.encode(), block, _RECORD_END)


def _labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, payload_digest: str) -> str:
    """Build a deterministic ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {payload_digest}').urn}>"


class CorruptRecordError(Exception):
    """Raised when a record is truncated, malformed, or fails digest verification."""


class _GzipMember(io.RawIOBase):
    """Streaming decompressor for the gzip member that starts with the `lookahead` bytes."""

    def __init__(self, source: BinaryIO, lookahead: bytes):
        self._source, self._ahead = source, lookahead
        self._inflater = zlib.decompressobj(_GZIP_FRAMING)

    @property
    def read_beyond(self) -> bytes:
        return self._inflater.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._ahead or self._source.read(_READ_BYTES)
            if not compressed:
                raise CorruptRecordError("the archive ends inside a gzip member")
            data = self._inflater.decompress(compressed, len(buffer))
            self._ahead = self._inflater.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                return len(data)
        return 0


class _DigestVerifier:
    """Verifies an incremental hash against a digest header such as `sha1:<base32 or hex>`."""

    def __init__(self, header: str | None):
        algorithm, _, self._stated = (header or "").partition(":")
        algorithm = algorithm.lower().replace("-", "")
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            algorithm, self._stated = "sha1", ""
        self._hash = hashlib.new(algorithm)
        self.update = self._hash.update

    def stated(self) -> str | None:
        if len(self._stated.rstrip("=")) in (0, 2 * self._hash.digest_size):
            return self._stated.lower() or None
        try:
            return base64.b32decode(
                self._stated + "=" * (-len(self._stated) % 8), True
            ).hex()
        except ValueError:
            raise CorruptRecordError("a digest is neither hex nor base 32") from None

    def verified(self, part_name: str) -> str:
        if self.stated() not in (None, self._hash.hexdigest()):
            raise CorruptRecordError(f"the {part_name} does not match its digest")
        return self._hash.hexdigest()


def _read_partition(
    batches: Iterable[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    for file_row in iter_rows(batches):
        with io.BufferedReader(open_for_reading(file_row["path"]), 4 << 20) as source:
            records = (record | file_row for record in read_records(source, payloads))
            yield from to_record_batches(records, RECORD, "payload")


def _parse_record(member: BinaryIO, payloads: bool) -> dict:
    if member.read(5) != b"WARC/":
        raise CorruptRecordError("the member holds no WARC record")
    _, fields = _read_header(member, _LONGEST_HEADER)
    block_size = _integer(fields.get("content-length"))
    if block_size is None or block_size < 0:
        raise CorruptRecordError("the record has no usable Content-Length")
    block_verifier = _DigestVerifier(fields.get("warc-block-digest"))
    payload_verifier = _DigestVerifier(fields.get("warc-payload-digest"))

    http_header, http_fields = b"", {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, http_fields = _read_header(
            member, min(block_size, _LONGEST_HEADER)
        )
    block_verifier.update(http_header)
    payload_size = block_size - len(http_header)
    chunks = []
    for start in range(0, payload_size, _READ_BYTES):
        if not (chunk := member.read(min(payload_size - start, _READ_BYTES))):
            break
        block_verifier.update(chunk)
        payload_verifier.update(chunk)
        if payloads:
            chunks.append(chunk)
    if member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise CorruptRecordError("the member does not end where Content-Length says")
    block_verifier.verified("block")

    is_revisit = fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _integer(fields.get("page-id")),
        "refers_to": _integer(fields.get("refers-to-page-id")),
        "payload_bytes": (
            _integer(http_fields.get("content-length")) if is_revisit else payload_size
        ),
        "payload_digest": (
            payload_verifier.stated()
            if is_revisit
            else payload_verifier.verified("payload")
        ),
        "headers": fields,
        "payload": b"".join(chunks) if payloads and not is_revisit else None,
    }


def _read_header(member: BinaryIO, max_bytes: int) -> tuple[bytes, dict[str, str]]:
    """Read up to a blank line and return the raw bytes and the fields keyed by lowercase name.

    The first line is not parsed as a field.
    """
    raw = bytearray(member.readline(max_bytes))
    fields = {}
    name = None
    while line := member.readline(max_bytes - len(raw)):
        raw += line
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return bytes(raw), fields


def _integer(text: str | None) -> int | None:
    try:
        return number if -(1 << 63) <= (number := int(text)) < 1 << 63 else None
    except (TypeError, ValueError):
        return None


def _seek_next_member(source: BinaryIO, position: int) -> bytes:
    """Scan from `position` for a gzip header and return the buffered bytes starting at it."""
    source.seek(position)
    buffer = b""
    while chunk := source.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""
