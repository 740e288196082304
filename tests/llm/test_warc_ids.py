"""Archives keep page ids of any size apart and take records of other types."""

import io
import struct

import zstandard

from farspark.llm import warc

BIG = 2**60


def archived(spark, scratch, pages):
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    return sorted(warc.archived_pages(spark, scratch).collect(), key=lambda r: (r.page_id is None, r.page_id))


def test_equal_pages_with_large_ids(spark, scratch):
    pages = [(BIG + i, f"http://{i}", "same") for i in (3, 1, 5)] + [(None, "n", "same"), (BIG + 7, "x", None), (-BIG - 1, None, "own")]
    rows = archived(spark, scratch, pages)
    assert [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows] == [
        (-BIG - 1, "response", None, 3), (BIG + 1, "response", None, 4), (BIG + 3, "revisit", BIG + 1, 4), (BIG + 5, "revisit", BIG + 1, 4),
        (BIG + 7, "response", None, 0), (None, "revisit", BIG + 1, 4)]


def test_empty_table_makes_no_archives(spark, scratch):
    assert archived(spark, scratch, []) == []


def test_archive_may_begin_with_information():
    # Made up after the format's own example of such a record.
    block = b"software: test\r\nformat: WARC File Format 1.1\r\n"
    info = (b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:d7ae5c10-e6b3-4d27-967d-34780c58ba39>\r\n"
            b"WARC-Date: 2016-01-11T23:24:25Z\r\nContent-Type: application/warc-fields\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block))
    shared = b"some text for a dictionary"
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared), write_content_size=True)
    frames = [compressor.compress(x) for x in (info, warc.build_record(5, "u", b"page", None, False))]
    archive = io.BytesIO(struct.pack("<II", warc.MAGIC, len(shared)) + shared + b"".join(frames))
    first, second = warc.read_archive(archive)
    assert (first["record_type"], first["page_id"], first["payload"]) == ("warcinfo", None, block)
    assert (second["record_type"], second["page_id"], second["payload"]) == ("response", 5, b"page")
