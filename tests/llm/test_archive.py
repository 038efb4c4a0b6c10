import io
import re
from datetime import UTC, datetime

import pytest
import zstandard

from tests.llm.corpora import make_dirty_documents, collect_by_id, prose, table
from watchtide.llm.archive import records
from watchtide.llm.archive.bundles import Archive, BundleConfig
from watchtide.llm.archive.seekable import SeekableReader, SeekableWriter

PAGES = {n: f"<p>{prose(n, 10 * n)}" for n in range(1, 60)} | {
    70: None,
    71: "",
    72: "\r\n\r\nWARC/1.1\r\n\x00\U0001f6d2\r\n\r\n",
    73: f"<p>{prose(9, 90)}",
    -5: f"<p>{prose(9, 90)}",
}
URLS = {
    1: "https://example.org/ä?q=a: b",
    2: "https://example.org/\r\nWARC-Type: forged",
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "with spaces"
    archive = Archive(spark, str(folder))
    pages_df = table(spark, PAGES, "page_id", "html", url=URLS)
    archive.write(
        make_dirty_documents(pages_df, "page_id", "html"),
        datetime(2025, 1, 20, tzinfo=UTC),
        1,
        BundleConfig(5000, 6000),
    )
    return archive, folder


def test_pages_round_trip_as_response_or_revisit_records(stored):
    actual = collect_by_id(
        stored[0].read(), "record_type", "refers_to", "payload", "payload_bytes"
    )
    payloads = {page_id: (html or "").encode() for page_id, html in PAGES.items()}
    expected = {
        page_id: ("response", None, payload, len(payload))
        for page_id, payload in payloads.items()
    }
    assert actual == expected | {
        page_id: ("revisit", -5, None, len(payloads[page_id])) for page_id in (9, 73)
    }


def test_reads_records_by_id_and_escapes_urls_in_headers(stored):
    archive = stored[0]
    record_ids = collect_by_id(
        archive.index().select("page_id", "record_id"), "record_id"
    )
    entries_df = archive.index().where(
        f"record_id IN {record_ids[1], record_ids[2], record_ids[3]}"
    )
    expected = [
        "https://example.org/ä?q=a:%20b",
        "https://example.org/%0D%0AWARC-Type:%20forged",
        "about:blank",
    ]
    assert collect_by_id(archive.read(entries_df), "url") == dict(
        enumerate(expected, 1)
    )


def test_standard_zstd_decoder_reads_bundles_as_consecutive_records(stored):
    bundles = list((stored[1] / "bundles").glob("*.warc.zst"))
    headers = []
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]
    record_ids = {header["Page-ID"]: header["WARC-Record-ID"] for header in headers}
    assert len(bundles) > 5 and len(headers) == len(set(record_ids.values())) == len(
        PAGES
    )
    assert [
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == [record_ids["-5"]] * 2
    assert {header["WARC-Date"] for header in headers} == {"2025-01-20T00:00:00Z"}


def test_ignores_orphaned_bundles_and_rejects_overwrite(spark, stored):
    archive, folder = stored
    (folder / "bundles" / "lost.warc.zst").write_bytes(b"")
    assert archive.read().count() == len(PAGES)
    with pytest.raises(FileExistsError):
        archive.write(table(spark, {}, "page_id", "html", url={}))


def test_reads_frames_independently_and_detects_corruption():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=10)
    positions = [
        writer.append(record) for record in (b"first", b"second", b"third", b"4th")
    ]
    writer.finish()
    assert positions == [(0, 0), (0, 5), (1, 0), (1, 5)]

    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(buffer.getvalue().replace(b"first", b"wrong")))
    assert reader.read(1, 5, 3) == b"4th"
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 0, 5)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(buffer.getvalue()[:-1]))
    record_id, record = records.encode(
        1, None, b"payload", None, "2025-01-20T00:00:00Z"
    )
    with pytest.raises(ValueError, match="damaged"):
        records.decode(record.replace(b"payload", b"playoad"), record_id)
