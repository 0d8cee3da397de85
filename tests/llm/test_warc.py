"""Test that WARC archives deduplicate payloads and round-trip every page losslessly."""

import gzip
import hashlib
import re

import pytest

from tests.llm.support import generate_text
from tests.support import (
    RUN_TIME,
    assert_matches_sql,
    assert_same_rows,
    read_reference_sql,
)
from wardlake.llm.queries import archived_pages
from wardlake.llm.warc import (
    list_archive_files,
    read_archives,
    resolve_revisits,
    write_archives,
)
from wardlake.llm.warc_files import format_record, read_records, sha1_base32

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page content that looks like the start of another WARC record.
FAKE_WARC_HEADER = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
LONG_TEXT = generate_text("long", 400_000)
EDGE_CASE_PAGES = [
    (3, "http://a.example/3", FAKE_WARC_HEADER),
    (-2, "http://a.example/2", FAKE_WARC_HEADER),
    (-2, "http://a.example/2", FAKE_WARC_HEADER),
    (None, None, FAKE_WARC_HEADER),
    (5, "http://a.example/5", None),
    (4, None, ""),
    (6, "http://a.example/6", LONG_TEXT),
    (7, "http://a.example/7", LONG_TEXT),
    (7, "http://a.example/7", "another"),
]


def test_sample_corpus_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        archived_pages(spark, corpus), read_reference_sql(archived_pages), corpus
    )


@pytest.mark.parametrize("min_payload_bytes", [0, 1])
def test_edge_case_pages_round_trip(table, tmp_path, min_payload_bytes):
    files_df = write_archives(
        table(EDGE_CASE_PAGES, PAGES_SCHEMA),
        str(tmp_path),
        RUN_TIME,
        min_payload_bytes,
        file_bytes=600,
    )
    records_df = resolve_revisits(read_archives(files_df, payloads=True))
    original_ids = [
        -2,
        None,
        -2,
        -2,
        None if min_payload_bytes else 4,
        None,
        None,
        6,
        None,
    ]
    expected = [
        (
            page_id,
            url,
            (html or "").encode(),
            "response" if original_id is None else "revisit",
            original_id,
        )
        for (page_id, url, html), original_id in zip(
            EDGE_CASE_PAGES, original_ids, strict=True
        )
    ]
    assert_same_rows(
        records_df.select("page_id", "url", "payload", "record_type", "refers_to"),
        expected,
    )

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(LONG_TEXT.encode())
        == archive_bytes.count(FAKE_WARC_HEADER.encode())
        == 1
    )
    assert len(set(re.findall(rb"WARC-Record-ID: (.*)", archive_bytes))) == len(
        EDGE_CASE_PAGES
    )
    response_ids = re.findall(
        rb"WARC-Type: response\r\nWARC-Record-ID: (.*)", archive_bytes
    )
    assert set(re.findall(rb"WARC-Refers-To: (.*)", archive_bytes)) < set(response_ids)


def test_reads_only_committed_files_and_prevents_header_injection(
    spark, table, tmp_path
):
    pages_df = table(
        [(1, "http://a.example/é\r\nWARC-Type: revisit", "x")], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path), RUN_TIME)
    (tmp_path / "of-a-lost-task.warc.gz").write_bytes(
        next(tmp_path.glob("*.warc.gz")).read_bytes()
    )
    records_df = read_archives(list_archive_files(spark, str(tmp_path))).select(
        "record_type", "url", "date"
    )
    escaped_url = "http://a.example/%C3%A9%0D%0AWARC-Type:%20revisit"
    assert_same_rows(records_df, [("response", escaped_url, "2025-01-11T00:00:00Z")])
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path), RUN_TIME)


def test_resolves_and_rewrites_third_party_archive(table, tmp_path):
    def build_record(record_type, url, block=b"", digest_input=None):
        headers = {
            "warc-type": record_type,
            "WARC-Target-URI": url,
            "Content-Type": "application/http;\r\n msgtype=response",
        }
        return format_record(
            {
                **headers,
                "WARC-Payload-Digest": digest_input
                and f"sha1:{sha1_base32(digest_input)}",
            },
            block,
        )

    raw_records = [
        build_record("warcinfo", None),
        build_record("revisit", "c", digest_input=b"page"),
        build_record("revisit", "d", digest_input=b"gone"),
    ]
    raw_records += [
        build_record("response", url, b"HTTP/1.0 200 OK\r\n\r\npage") for url in "ab"
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(raw_records))
    records_df = resolve_revisits(
        read_archives(
            table([(f"file:{tmp_path}/crawl.warc",)], "url string"), payloads=True
        )
    )
    assert_same_rows(
        records_df.select("url", "payload"),
        [("a", b"page"), ("b", b"page"), ("c", b"page"), ("d", None)],
    )
    files_df = write_archives(
        records_df.dropna(subset="payload"),
        str(tmp_path / "new"),
        RUN_TIME,
        payload_column="payload",
    )
    assert_same_rows(
        read_archives(files_df).select("record_type"),
        [("response",), ("revisit",), ("revisit",)],
    )


@pytest.mark.parametrize("payloads", [False, True])
def test_resolves_revisits_regardless_of_digest_algorithm(table, tmp_path, payloads):
    def build_record(record_type, page_id, digest, block=b""):
        return format_record(
            {
                "WARC-Type": record_type,
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": digest,
            },
            block,
        )

    sha1 = sha1_base32(b"page")
    sha256 = f"sha256:{hashlib.sha256(b'page').hexdigest()}"
    raw_records = [
        build_record("response", 1, sha256, b"page"),
        build_record("response", 2, None, b"other"),
    ]
    raw_records += [
        build_record("revisit", 3, sha256),
        build_record("revisit", 4, f"sha1:{sha1}"),
        build_record("revisit", 5, None),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(raw_records))
    records_df = resolve_revisits(
        read_archives(table([(f"file:{tmp_path}/crawl.warc",)], "url string"), payloads)
    )
    expected = [
        (1, sha1, None),
        (2, sha1_base32(b"other"), None),
        (3, sha1, 1),
        (4, sha1, 1),
        (5, None, None),
    ]
    assert_same_rows(
        records_df.select("page_id", "payload_digest", "refers_to"), expected
    )


def test_truncated_file_raises(tmp_path):
    (tmp_path / "cut.warc").write_bytes(format_record({}, b"0123456789")[:-8])
    with pytest.raises(ValueError, match="ends inside a record"):
        list(read_records(f"file:{tmp_path}/cut.warc"))


def test_empty_input(table, tmp_path):
    assert_same_rows(
        resolve_revisits(
            read_archives(
                write_archives(table([], PAGES_SCHEMA), str(tmp_path), RUN_TIME)
            )
        ),
        [],
    )
