import gzip
import hashlib
import io
import random
import tracemalloc

from retailflow.llm import queries, warc
from tests.llm.support import PAGE_SCHEMA, create_df, write_corpus
from tests.support.compare import (
    assert_matches_sql,
    collect_rows,
    collect_sorted_tuples,
)

# A synthetic page whose content imitates a WARC record boundary.
FAKE_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40


def make_warc_record(
    block: bytes, *header_fields: str, length: int | None = None
) -> bytes:
    """Build a gzipped WARC record as a third-party tool would write it."""
    header = "\r\n".join(
        ["WARC/1.0", *header_fields, f"content-length: {length or len(block)}"]
    )
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def test_records_match_reference_sql(spark, tmp_path, corpus_dir, specs):
    bodies = [
        None,
        "",
        "x" * 999,
        "x" * 1000,
        "é" * 500,
        FAKE_HEADER_PAYLOAD,
        "long " * 1_000_000,
    ] * 3
    urls = [None, "", "http://a.example/é x\r\nWARC-Type: forged"] * 7
    edge_case_dir = write_corpus(
        tmp_path / "odd", pages=zip(range(10, -11, -1), urls, bodies)
    )
    for data_dir in (corpus_dir, edge_case_dir, write_corpus(tmp_path / "empty")):
        assert_matches_sql(
            queries.warc_round_trip(spark, data_dir), data_dir, specs["warc_round_trip"]
        )


def test_revisit_record_references_the_response_with_its_payload(spark, tmp_path):
    pages = [
        (page_id, "http://a.example/a b", FAKE_HEADER_PAYLOAD)
        for page_id in (None, 1, 2, 2)
    ]
    warc.write_archives(
        create_df(spark, pages, PAGE_SCHEMA), str(tmp_path), archive_bytes=1
    )
    records = collect_rows(warc.read_archives(spark, str(tmp_path)).orderBy("page_id"))
    assert [
        (row["record_type"], row["refers_to"], row["payload"]) for row in records
    ] == [
        *[("revisit", 2, None)] * 2,
        *[("response", None, FAKE_HEADER_PAYLOAD.encode())] * 2,
    ]
    revisit, response = (dict(records[n]["headers"]) for n in (1, 2))
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert {row["url"] for row in records} == {"http://a.example/a%20b"}
    archives = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ]
    assert len(archives) == 4 and all(
        content.startswith(b"WARC/1.1\r\n") for content in archives
    )


def test_discovers_and_reads_third_party_archives(spark, tmp_path):
    content_type_header = "Content-Type: application/http; msgtype=response"
    digest_header = (
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}"
    )
    (tmp_path / "a crawl").mkdir()
    (tmp_path / "a crawl" / "one.warc.gz").write_bytes(
        make_warc_record(b"software: none", "warc-type: warcinfo")
        + make_warc_record(
            b"HTTP/1.0 200 OK\n\nbody",
            "WARC-Type:\r\n\tresponse",
            content_type_header,
            digest_header,
        )
    )
    assert collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path)), "record_type", "payload"
    ) == [
        ("response", b"body"),
        ("warcinfo", b"software: none"),
    ]


def test_corruption_is_isolated_to_the_affected_record():
    valid_record = make_warc_record(
        random.Random(0).randbytes(100_000), "WARC-Type: resource"
    )
    # All of these are deliberately corrupted for the test.
    corrupt_records = {
        "payload does not match": make_warc_record(
            b"text", "WARC-Payload-Digest: sha1:" + "A" * 32
        ),
        "block does not match": make_warc_record(
            b"text", "WARC-Block-Digest: md5:" + "0" * 32
        ),
        "neither hex nor": make_warc_record(b"text", "WARC-Block-Digest: sha1:!"),
        "does not end where": make_warc_record(b"text", length=3),
        "not end where": make_warc_record(b"text", length=10**15),
        "no usable Content-Length": make_warc_record(b"text", length=-1),
        "no WARC record": gzip.compress(b"plain text", mtime=0),
        "incorrect header": b"not compressed",
        "incorrect data check": make_warc_record(b"text")[:-8] + bytes(8),
    }
    archive = (
        b"".join(corrupt + valid_record for corrupt in corrupt_records.values())
        + valid_record[:-20]
    )
    records = list(warc.read_records(io.BytesIO(archive)))
    for record, message in zip(
        records[::2], [*corrupt_records, "ends inside"], strict=True
    ):
        assert message in record["error"]
    for record in records[1::2]:
        assert record["payload_bytes"] == 100_000
        assert archive[record["offset"] :].startswith(valid_record)


def test_large_record_is_verified_in_constant_memory():
    size = 64 << 20
    archive = io.BytesIO(make_warc_record(bytes(size)))
    digest = hashlib.sha1(bytes(size)).hexdigest()
    tracemalloc.start()
    (record,) = warc.read_records(archive, payloads=False)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record["payload_bytes"], record["payload_digest"]) == (size, digest)
    assert peak < 1 << 20
