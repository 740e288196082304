"""WARC archives compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame (magic number 0x184D2A5D) that holds the
dictionary; each record follows as a frame of its own.  The reader loads the dictionary
from that frame, decodes one frame at a time, and checks each record's version line,
header fields, content length, HTTP length and payload digest.  A damaged archive raises
an error that names the file and the place.

Pages with equal payloads are stored once: the one with the smallest page_id as a
response, the others as revisits that refer to it.  Null html is an empty payload; null
urls leave out the target; repeated rows with the smallest page_id are all responses.
An empty table makes no archives.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.session import job_dir

MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
DICTIONARY_PAGES = 500
ARCHIVE_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def record_urn(page_id: int | str | None) -> str:
    """A record id that carries the page id; null has the one above all 64-bit numbers."""
    return f"<urn:uuid:{uuid.UUID(int=1 << 64 if pd.isna(page_id) else int(page_id) % (1 << 64))}>"


def page_of(urn: str) -> int | None:
    number = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    return None if number >> 64 else number - (number >> 63 << 64)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | str | None, url: str | None, payload: bytes, refers_to: int | str | None, revisit: bool) -> bytes:
    """A response record, or a revisit record, which has the HTTP header and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = [] if url is None else ["WARC-Target-URI: " + url.translate({10: "%0A", 13: "%0D"})]
    refers = ["WARC-Refers-To: " + record_urn(refers_to), "WARC-Profile: " + REVISIT_PROFILE] if revisit else []
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", "WARC-Record-ID: " + record_urn(page_id),
            "WARC-Date: 1970-01-01T00:00:00Z", *target, "WARC-Payload-Digest: sha1:" + digest(payload), *refers,
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join([*head, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record; a ValueError tells what is wrong with it.

    Records other than responses and revisits, such as ``warcinfo``, have their whole block as payload and no page.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    fields = {name.lower(): value for name, _, value in (x.partition(": ") for x in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not found or version not in ("WARC/1.0", "WARC/1.1") or missing:
        raise ValueError(f"not a WARC record header ({version[:20]!r}, missing {sorted(missing)})")
    if len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"content length {fields['content-length']}, but the block has {len(rest) - 4} bytes")
    kind, block = fields["warc-type"], rest[:-4]
    revisit, plain = kind == "revisit", kind not in ("response", "revisit")
    http, _, payload = (b"", b"", block) if plain else block.partition(b"\r\n\r\n")
    length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
    named = fields.get("warc-payload-digest", "").removeprefix("sha1:") or digest(payload)
    if not revisit and (len(payload) != length or (not plain and digest(payload) != named)):
        raise ValueError("the payload does not match its length or digest")
    return {"page_id": None if plain else page_of(fields["warc-record-id"]), "payload_bytes": length, "payload_digest": named,
            "record_type": kind, "refers_to": page_of(fields["warc-refers-to"]) if revisit else None,
            "url": fields.get("warc-target-uri"), "payload": None if revisit else payload}


def train_dictionary(pages: list[bytes]) -> bytes:
    """A dictionary from sample pages; where they are too few to train on, their own text."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pages).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pages)[-DICTIONARY_BYTES:]


def read_archive(stream, name: str = "archive") -> Iterator[dict]:
    """Records of an open archive, one frame at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != MAGIC:
        raise ValueError(f"{name}: no dictionary frame at the start")
    shared = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    data, number = stream.read(1 << 16), 0
    while data:
        frame, parts = shared.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError(f"{name}: record {number} is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(1 << 16)
        try:
            yield parse_record(b"".join(parts))
        except ValueError as error:
            raise ValueError(f"{name}: record {number}: {error}") from error
        data, number = data or stream.read(1 << 16), number + 1


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives below ``folder``; returns their paths.

    Payloads shorter than ``least_bytes`` are always stored.  Each attempt of a task writes
    files of its own, and only those of attempts that ended well are listed.
    """
    spark = pages.sparkSession
    sample = [(r[0] or "").encode() for r in pages.select("html").limit(DICTIONARY_PAGES).collect()]
    shared = train_dictionary(sample)
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", body.alias("body"), F.sha2(body, 256).alias("hash"))
    first = hashed.groupBy("hash").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared), write_content_size=True)
        head = struct.pack("<II", MAGIC, len(shared)) + shared
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def flush(frames: list[bytes]) -> pd.DataFrame:
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(path, compression=None) as out:
                out.write(b"".join([head, *frames]))
            return pd.DataFrame({"path": [path], "records": [len(frames)]})

        frames, size = [], 0
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                revisit = not pd.isna(refers_to) and refers_to != page_id and len(payload) >= least_bytes
                frames.append(compressor.compress(build_record(page_id, url, payload, refers_to, revisit)))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush(frames)
                    frames, size = [], 0
        if frames:
            yield flush(frames)

    # Ids travel as text: pandas would turn whole numbers beside nulls into floats.
    (hashed.join(first, "hash", "left").select(F.col("page_id").cast("string"), "url", "body", F.col("refers_to").cast("string"))
     .mapInPandas(write, "path string, records long").write.parquet(f"{folder}/written"))
    return spark.read.parquet(f"{folder}/written")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives that ``write_archives`` lists."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_stream(path, compression=None) as stream:
                    held, size = [], 0
                    for record in read_archive(stream, path):
                        size += len(record["payload"] or b"") + 500
                        held.append(record if with_payload else record | {"payload": None})
                        if size >= 4 << 20:
                            yield _frame(held)
                            held, size = [], 0
                    if held:
                        yield _frame(held)

    spread = max(archives.sparkSession.sparkContext.defaultParallelism, archives.count())
    return archives.select("path").repartition(spread).mapInPandas(read, FIELDS)


def _frame(records: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(records, dtype=object)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages say about each page, read back from them."""
    target = job_dir(spark, "warc")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archives(archives, target, with_payload=False).drop("url", "payload")
