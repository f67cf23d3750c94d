"""Web archives (WARC) compressed record by record with an embedded dictionary.

Pages share most of their markup, but a record compressed alone cannot refer to
its neighbours. Each archive therefore trains a Zstandard dictionary on its own
records, stores it in a leading skippable frame and compresses every record as
a frame of its own, so one record can be read without the others.

An archive is a row of bytes in a DataFrame: Spark writes and reads it in any
store that it reaches, and ``data`` is the content of a ``.warc.zst`` file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_dir

DICTIONARY_FRAME = 0x184D2A5D  # skippable-frame number that marks a dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20  # records that a dictionary is trained on, spread over the archive
ARCHIVE_BYTES = 16 << 20  # records in an archive, before compression
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                written_at: str) -> bytes:
    """One record: the full response, or for a revisit its headers and a reference."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": written_at,
              "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
              "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": name(refers_to) if revisit else None,
              "WARC-Profile": SAME_PAYLOAD if revisit else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def record_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records spread over the archive; too few to train on serve as they are."""
    step = max(1, -(-sum(map(len, records)) // SAMPLE_BYTES))
    sample = records[::step]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8, steps=1)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(r[:2048] for r in sample)[-DICTIONARY_BYTES:],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compressed_archive(records: list[bytes]) -> bytes:
    """The archive: dictionary frame first, then a frame for each record."""
    dictionary = record_dictionary(records)
    data = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(data)), data, *map(compressor.compress, records)])


def archive_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in an archive."""
    frame, size = struct.unpack_from("<II", archive)
    if frame != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
    source = io.BytesIO(archive)
    source.seek(8 + size)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 20)
    while stream.readline():
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[key] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def written_archives(pages: DataFrame, least_bytes: int = 0, written_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive all ``pages`` (page_id, url, html); returns archive (name) and data.

    Among records with equal payloads of at least ``least_bytes``, the one with
    the smallest page id holds the payload and the others revisit it. Null html
    is an empty payload, null ids come last, and of repeated rows one holds
    the payload.
    """
    html = F.coalesce("html", F.lit(""))
    staged = pages.select("page_id", "url", "html").withColumns({
        "_row": F.monotonically_increasing_id(), "_sha1": F.sha1(F.encode(html, "UTF-8")), "_bytes": F.octet_length(html)})
    path = new_output_dir(pages.sparkSession, "archive-pages")
    staged.write.option("compression", "zstd").parquet(path)
    staged = pages.sparkSession.read.parquet(path)
    holders = (staged.where(F.col("_bytes") >= least_bytes).groupBy("_sha1")
               .agg(F.count(F.lit(1)).alias("_copies"),
                    F.min(F.struct(F.col("page_id").isNull(), "page_id", "_row")).alias("_holder"))
               .where("_copies > 1").select("_sha1", F.col("_holder.page_id").alias("_first"), F.col("_holder._row").alias("_first_row")))
    records = staged.join(holders, "_sha1", "left").select(
        "page_id", "url", "html", "_first", F.coalesce(F.col("_row") != F.col("_first_row"), F.lit(False)).alias("_revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, done, part = [], 0, 0, TaskContext.get().partitionId()

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f"pages-{part:06d}-{done:04d}.warc.zst"]), pa.array([compressed_archive(waiting)], pa.binary())],
                names=["archive", "data"])

        for batch in batches:
            for page_id, url, html, first, revisit in zip(*(c for c in batch.columns)):
                record = warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), first.as_py(),
                                     revisit.as_py(), written_at)
                if waiting and size + len(record) > ARCHIVE_BYTES:
                    yield archive()
                    waiting, size, done = [], 0, done + 1
                waiting.append(record)
                size += len(record)
        if waiting:
            yield archive()

    return records.mapInArrow(write, "archive string, data binary")


def read_records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of ``archives``, with the size and digest of the full payload.

    For responses both are taken from the payload itself, for revisits from the
    record's headers.
    """
    def page(name: str) -> int | None:
        number = name.removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    def rows(datas: Iterable[bytes]) -> Iterator[tuple]:
        for data in datas:
            for fields, block in archive_records(data):
                head, _, payload = block.partition(b"\r\n\r\n")
                revisit = fields["WARC-Type"] == "revisit"
                size = int(head.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
                digest = (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                          else base64.b32encode(hashlib.sha1(payload).digest()).decode())
                yield (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                       page(fields["WARC-Refers-To"]) if revisit else None, size, digest,
                       payload if with_payload and not revisit else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for batch in batches:
            for data in batch.column(0):
                found = list(rows([data.as_py()]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    return archives.select("data").mapInArrow(read, RECORD_SCHEMA)
