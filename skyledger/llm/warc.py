"""Web archives: writing pages as WARC records, normalising whole-file gzip archives, reading by offset.

``write_archives`` writes each output file as one gzip stream, the way plain
compressors do.  ``normalise_archives`` inflates such a file once from start to
end, writes every record again as a gzip member of its own, and lists where each
member lies, so that ``read_records`` can fetch any record alone.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.sinks import checkpoint_dir, materialize

#: Payloads shorter than this are always stored, as a revisit record would save nothing.
REVISIT_BYTES = 1_000
LEVEL = 4

INDEX = ("archive string, offset long, length long, record_id string, record_type string, target_uri string, "
         "refers_to string")
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, " \
          "payload_digest string, payload binary"


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record as text for each page, in column ``value``, without the blank lines that follow it.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, those with the
    largest ``page_id`` are responses and the others revisits that refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    p = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                     payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    # Written out first, so that a payload shared by many pages can be split over tasks in the join.
    shared = materialize(p.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    p = p.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") < F.col("original"),
                                                                          F.col("original").isNotNull()))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size",
                    F.lit("\r\n\r\n"))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload"))
    return p.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"), F.lit("\r\nWARC-Target-URI: "), "url",
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(F.col("revisit"), F.concat(F.lit("\r\nWARC-Refers-To: "), urn("original"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write the pages' records to ``folder`` as gzip files of many records each."""
    page_records(pages).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank line, by lower-case name."""
    out = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def raw_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and its whole bytes, reading the stream once."""
    while start := stream.readline():
        if not start.strip():
            continue
        if not start.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {start[:80]!r}")
        head = [start]
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            head.append(line)
        fields = _fields(io.BytesIO(b"".join(head[1:])))
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        yield fields, b"".join((*head, b"\r\n", block, b"\r\n\r\n"))


def normalise_archives(spark: SparkSession, source: str, target: str, index: str) -> DataFrame:
    """Rewrite every gzip archive in ``source`` with one member per record, and write their offsets to ``index``.

    Tasks write to ``target`` themselves, so it must be a folder that all
    executors share and that pyarrow can write.  Each archive appears under its
    final name only once complete; a task that runs again replaces it with equal
    bytes.  Returns the index table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        for b in batches:
            for path, content in zip(b.column(0), b.column(1), strict=True):
                name = re.sub(r"(\.txt)?\.gz$", "", path.as_py().rsplit("/", 1)[-1]) + ".warc.gz"
                unfinished, rows, at = f"{root}/{name}.{uuid.uuid4().hex}", [], 0
                with (store.open_output_stream(unfinished, compression=None) as out,
                      gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())) as whole):
                    for f, record in raw_records(io.BufferedReader(whole)):
                        member = gzip.compress(record, LEVEL, mtime=0)
                        out.write(member)
                        rows.append((f"{target}/{name}", at, len(member), f.get("warc-record-id"), f.get("warc-type"),
                                     f.get("warc-target-uri"), f.get("warc-refers-to")))
                        at += len(member)
                store.move(unfinished, f"{root}/{name}")
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64() if i in (1, 2) else pa.string())
                         for i, c in enumerate(zip(*rows, strict=True))],
                        [c.split()[0] for c in INDEX.split(", ")])

    store, root = fs.FileSystem.from_uri(target)
    store.create_dir(root)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path", "content")
    files.mapInArrow(run, INDEX).write.parquet(index)
    return spark.read.parquet(index)


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Fetch each indexed record by its offset; sizes and digests are of the full payload, also for revisits.

    Fails where a stored payload does not match its digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for b in batches:
            rows = []
            for archive, offset, length in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True):
                if archive != opened:
                    store, path = fs.FileSystem.from_uri(archive)
                    opened, file = archive, store.open_input_file(path)
                file.seek(offset)
                fields, record = next(raw_records(io.BytesIO(gzip.decompress(file.read(length)))))
                stream = io.BytesIO(record[record.index(b"\r\n\r\n") + 4:-4])
                stream.readline()
                http = _fields(stream)
                payload, digest = stream.read(), fields["warc-payload-digest"].removeprefix("sha1:")
                if fields["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
                rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
                             fields.get("warc-refers-to"), int(http["content-length"]), digest,
                             payload if payloads else None))
            types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 7, types, strict=True)],
                [c.split()[0] for c in RECORDS.split(", ")])

    return index.select("archive", "offset", "length").mapInArrow(run, RECORDS)


def archive_pages(pages: DataFrame, folder: str | None = None, payloads: bool = True) -> DataFrame:
    """Write pages (page_id, url, html) to archives and read them back, one row per page.

    Returns (page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload); ``payload`` is null for revisits.  ``folder`` defaults
    to a new one in the shared checkpoint folder.  A null html is an empty
    payload, a null url an empty one; a null ``page_id`` is written as an empty
    id and read back as null.  Repeated rows are written each; copies that share
    the largest page_id are all responses.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, f"{folder}/streams")
    index = normalise_archives(spark, f"{folder}/streams", f"{folder}/archives", f"{folder}/index")
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(.*)>', 1) as {id_type})")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return read_records(index, payloads).select(
        number("record_id").alias("page_id"), F.col("target_uri").alias("url"), "payload_bytes", "payload_digest",
        "record_type", number("refers_to").alias("refers_to"), "payload")
