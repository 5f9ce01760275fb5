import gzip
import io
import zlib
from datetime import UTC, datetime
from email import message_from_bytes
from pathlib import Path

import pytest

from memowatch import Output
from memowatch.llm import jobs, warc
from memowatch.llm.warc_format import parse_records, sha1_base32
from memowatch.session import create_local_dataframe
from tests.llm.corpus import (
    PAGES_SCHEMA,
    LOW_LIMITS_CONF,
    run_reference_sql,
    get_shuffled_columns,
)
from tests.support import assert_tables_equal


def read_gzip_members(folder: str) -> list[tuple]:
    """Return the WARC header and block of each gzip member, without using the library's parser."""
    members = []
    for path in Path(folder).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
            members.append(
                (message_from_bytes(header.partition(b"\r\n")[2]), block[:-4])
            )
            remaining = decompressor.unused_data
    return members


def make_third_party_record(
    record_type: str, record_no: int, block: bytes, *extra_fields: str
) -> bytes:
    """Build a synthetic WARC record in the style of a third-party crawler."""
    fields = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_no}>",
        f"WARC-Date: 2024-01-0{record_no}T00:00:00Z",
    ]
    fields += [
        f"WARC-Target-URI: http://site.test/{record_no}",
        "Content-Type: application/http;\r\n msgtype=response",
    ]
    header = "\r\n".join(
        ["WARC/1.0", *fields, *extra_fields, f"Content-Length: {len(block)}"]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF], ids=["broadcast", "shuffled"])
def test_archive_pages_matches_reference_sql(spark, configure, corpus, limits):
    configure(limits)
    assert_tables_equal(
        jobs.archive_pages(spark, corpus), run_reference_sql(corpus, "archive_pages")
    )


def test_payloads_are_not_shuffled_when_originals_exceed_broadcast_limit(
    spark, configure, corpus
):
    configure(LOW_LIMITS_CONF)
    records = warc.build_response_records(jobs.read_table(spark, corpus, "pages"))
    assert "payload" in get_shuffled_columns(records.repartition("url"))
    assert not get_shuffled_columns(warc.deduplicate_records(records))


def test_archives_conform_to_warc_spec_and_deduplicate_payloads(spark, tmp_path):
    pages = create_local_dataframe(
        spark,
        [(2, "http://b.test/", "é\r\n\r\nx"), (1, "http://a.test/", "é\r\n\r\nx")],
        PAGES_SCHEMA,
    )
    records = warc.build_response_records(
        pages.withColumn("payload", pages.url), datetime(2024, 2, 1, tzinfo=UTC)
    )
    folder = warc.write_archives(
        warc.deduplicate_records(records), Output(spark, tmp_path / "with space")
    )
    (response, response_block), (revisit, revisit_block) = sorted(
        read_gzip_members(folder), key=lambda member: member[0]["WARC-Type"]
    )

    assert (
        response_block == revisit_block + "é\r\n\r\nx".encode()
        and revisit_block.startswith(b"HTTP/1.1 200 OK")
    )
    for header, block in [(response, response_block), (revisit, revisit_block)]:
        assert header["Content-Length"] == str(len(block))
        assert header["WARC-Block-Digest"] == f"sha1:{sha1_base32(block)}"
        assert header["WARC-Payload-Digest"] == "sha1:" + sha1_base32(
            "é\r\n\r\nx".encode()
        )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.test/"
    assert revisit["WARC-Refers-To-Date"] == "2024-02-01T00:00:00Z"
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    assert warc.read_archives(spark, folder).count() == 2
    assert (
        warc.deduplicate_records(records, min_bytes=8)
        .where("record_type = 'revisit'")
        .isEmpty()
    )


def test_deduplicates_third_party_archives_and_updates_revisit_references(
    spark, tmp_path
):
    http_header = b"HTTP/1.0 200 OK\r\n\r\n"
    payload = bytes(range(256))
    records = [
        make_third_party_record("warcinfo", 1, b""),
        make_third_party_record("response", 3, http_header + payload),
        make_third_party_record("response", 2, http_header + payload),
        make_third_party_record(
            "revisit",
            4,
            http_header,
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
            "WARC-Refers-To: <3>",
        ),
        make_third_party_record(
            "revisit",
            5,
            http_header,
            "WARC-Payload-Digest: sha1:ABSENT",
            "WARC-Refers-To: <elsewhere>",
        ),
        make_third_party_record("request", 6, b"POST / HTTP/1.0\r\n\r\n" + payload),
    ]
    (source := tmp_path / "crawl").mkdir()
    (source / "a.warc").write_bytes(b"".join(records[:2]))
    (source / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[2:])))

    folder = warc.deduplicate_archives(
        str(source), Output(spark, tmp_path / "deduplicated")
    )
    result = warc.resolve_revisits(warc.read_archives(spark, folder)).orderBy("date")
    assert result.select(
        "record_type", "original_record_id", "payload_bytes", "payload"
    ).collect() == [
        ("response", None, 256, payload),
        ("revisit", "<urn:test:2>", 256, b""),
        ("revisit", "<urn:test:2>", 256, b""),
        ("revisit", "<elsewhere>", None, b""),
        ("request", None, 256, payload),
    ]


@pytest.mark.parametrize(
    "content",
    [b"not an archive\r\n", make_third_party_record("response", 1, b"0123456789")[:-9]],
)
def test_corrupt_archive_raises_with_file_name(content):
    with pytest.raises(ValueError, match="broken.warc"):
        list(parse_records(io.BytesIO(content), "broken.warc"))
