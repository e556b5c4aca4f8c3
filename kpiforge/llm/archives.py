"""Web pages as dictionary-compressed WARC archives.

Every archive starts with a skippable Zstandard frame that holds a dictionary built from the archive's own records;
each record is a frame of its own, compressed with that dictionary, so it can be read alone. A page whose payload is
archived elsewhere becomes a revisit record that names the archived one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.common import table
from kpiforge.session import work_dir
from kpiforge.sources.sinks import write_stage

#: Payload bytes after which a new archive is begun. A larger page has an archive of its own.
ARCHIVE_BYTES = 16_000_000
#: The table beside the archives that lists them.
LIST = "_archives"
DICTIONARY_BYTES = 64_000
#: Sample bytes that a dictionary is built from.
SAMPLE_BYTES = 4_000_000
SKIPPABLE = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record. The id is made from the page id; a revisit keeps the HTTP header but not the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
        f"WARC-Record-ID: <urn:uuid:{uuid.UUID(int=page_id % 2**64)}>",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
    ]
    if url:
        # White space and control characters would end the header line.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:uuid:{uuid.UUID(int=refers_to % 2**64)}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress(records: list[bytes]) -> bytes:
    """An archive of the records. Where they are too few for a dictionary, the archive has none."""
    samples, total = [], 0
    for r in records:
        if total + len(r) <= SAMPLE_BYTES:
            samples.append(r)
            total += len(r)
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(256, total // 10)), samples, k=256, d=8)
    except zstandard.ZstdError:
        compressor, head = zstandard.ZstdCompressor(), b""
    else:
        compressor, raw = zstandard.ZstdCompressor(dict_data=trained), trained.as_bytes()
        head = struct.pack("<II", SKIPPABLE, len(raw)) + raw
    return head + b"".join(map(compressor.compress, records))


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by lower-case name, and the block of each record of an archive."""
    trained = None
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == SKIPPABLE:
        end = 8 + struct.unpack_from("<I", archive, 4)[0]
        trained, archive = zstandard.ZstdCompressionDict(archive[8:end]), archive[end:]
    view = memoryview(archive)
    while len(view):
        frame = zstandard.ZstdDecompressor(dict_data=trained).decompressobj()
        data = frame.decompress(view)
        view = view[len(view) - len(frame.unused_data) :]
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        yield fields, rest[: int(fields["content-length"])]


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, refers_to``: of pages with equal payloads of at least ``min_bytes``, all but the one
    with the largest id refer to it. Null html is an empty payload; rows without an id are left out."""
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.where(F.col("page_id").isNotNull()).select("page_id", "url", payload.alias("payload"))
    keyed = pages.withColumn("digest", F.sha1("payload"))
    repeated = (
        keyed.where(F.length("payload") >= min_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("last"), F.min("page_id").alias("first")).where(F.col("first") < F.col("last"))
        .select("digest", "last")
    )
    refers_to = F.when(F.col("last") != F.col("page_id"), F.col("last"))
    return keyed.join(repeated, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str) -> int:
    """Write ``page_id, url, payload, refers_to`` as archives into a folder that all executors share; return how many
    records were written.

    Every attempt of a task writes files of its own. The list of archives names those of the attempts that counted, so
    files of lost, repeated or doubled attempts, and of earlier runs, are never read."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        attempt, files, records, size = uuid.uuid4().hex, [], [], 0

        def finish() -> None:
            files.append((f"part-{attempt}-{len(files):05d}.warc.zst", len(records)))
            with store.open_output_stream(f"{path}/{files[-1][0]}", compression=None) as out:
                out.write(compress(records))

        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                records.append(record(page_id, url, payload, None if pd.isna(refers_to) else int(refers_to), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    finish()
                    records, size = [], 0
        if records:
            finish()
        yield pd.DataFrame(files, columns=["file", "n"]).astype({"file": str, "n": "int64"})

    written = pages.select("page_id", "url", "payload", "refers_to").mapInPandas(write, "file string, n long")
    return write_stage(written, f"{folder}/{LIST}").agg(F.sum("n")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived record: ``page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload``
    (null for revisits). Length and digest are those of the full payload, also for revisits."""

    def page(reference: str | None) -> int | None:
        if reference is None:
            return None
        number = uuid.UUID(reference.removeprefix("<urn:uuid:").removesuffix(">")).int
        return number - 2**64 if number >= 2**63 else number

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in read_records(content):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["warc-type"] == "revisit"
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
                    digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
                    rows.append((page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], length,
                                 digest, page(fields.get("warc-refers-to")), None if revisit else payload))
                columns = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
                yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    listed = spark.read.parquet(f"{folder}/{LIST}").select("file")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.warc.zst").load(folder)
    files = files.withColumn("file", F.substring_index("path", "/", -1)).join(listed, "file", "left_semi")
    return files.select("content").mapInPandas(
        parse, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    folder = f"{work_dir(spark, 'page-archives')}/archives"
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    pages = mark_revisits(table(spark, tables_dir, "pages"))
    if not write_archives(pages, folder, "2026-01-01T00:00:00Z"):
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
