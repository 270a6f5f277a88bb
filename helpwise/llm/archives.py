"""Write web pages as WARC archives, and read them back.

Equal rows give equal files, however Spark deals them out: records come in the
order of their ids, ids are cut into shards by exact running sums of the
pages' sizes, and headers hold nothing that changes between runs.  A file ends
when its compressed records reach a size.  A page whose content an earlier one
has already is written as a revisit, without it.

Tasks write under temporary names and report the files that they finished;
only those get their final names, and the manifest is written last.  A task
that is lost and run again thus leaves no record twice, and an archive without
a manifest is not complete.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpwise.llm.joins import few
from helpwise.llm.wordhash import pieces
from helpwise.session import new_run_dir, ship_package, stored

VERSION = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard long, file int, path string, records long, bytes long, sha256 string"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path or URI names, and the path there; any store that Arrow can write to will do."""
    plain = re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", path))
    return (fs.LocalFileSystem(), plain) if plain.startswith("/") else fs.FileSystem.from_uri(plain)


def base32(hexadecimal: str) -> str:
    return base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record(page_id: int, url: str | None, html: bytes, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record.  ``size`` and ``sha1`` (hexadecimal) describe the whole payload, also of a revisit."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += html if refers_to is None else b""
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{base32(sha1)}"), ("WARC-Block-Digest", f"sha1:{base32(hashlib.sha1(block).hexdigest())}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return gzip.compress(VERSION + head + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(WARC headers, HTTP head, payload) of every record of a file, one at a time."""
    with gzip.GzipFile(fileobj=file) as text:
        while line := text.readline():
            if line != VERSION:
                raise ValueError(f"a record begins with {line[:20]!r}")
            headers = {}
            while (line := text.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                headers[name] = value
            block = text.read(int(headers["Content-Length"]))
            if text.read(4) != b"\r\n\r\n" or headers["WARC-Block-Digest"] != f"sha1:{base32(hashlib.sha1(block).hexdigest())}":
                raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
            head, _, payload = block.partition(b"\r\n\r\n")
            yield headers, head, payload


def described(pages: DataFrame) -> DataFrame:
    """(page_id, size, sha1): the payload of every page, without it."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select("page_id", F.octet_length(html).cast("long").alias("size"), F.sha1(html).alias("sha1"))


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """(page_id, refers_to) for all payloads of ``least`` bytes or more that a page with a smaller id has as well."""
    large = pages.where(F.col("size") >= least)
    first = large.groupBy("sha1", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("times"))
    first = stored(first.where("times > 1").drop("times"))
    return large.join(few(first), ["sha1", "size"]).where("page_id != refers_to").select("page_id", "refers_to")


def shard_starts(pages: DataFrame, most: int) -> np.ndarray:
    """The first id of every shard, in order; the pages of a shard have about ``most`` bytes."""
    ordered = stored(pages.select("page_id", "size").repartitionByRange("page_id").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.min("page_id").alias("first"), F.sum("size").alias("bytes")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("before")
    )
    within = F.sum("size").over(Window.partitionBy("part").orderBy("page_id")) - F.col("size")
    placed = ordered.withColumn("within", within).join(parts, "part").withColumn("shard", F.floor((F.col("before") + F.col("within")) / most))
    starts = placed.groupBy("shard").agg(F.min("page_id").alias("start")).toPandas()
    return np.sort(starts["start"].to_numpy(np.int64))


def _records(starts: np.ndarray, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in pieces(batch, "html", 1 << 22)):
            columns = (piece.column(c).to_pylist() for c in ("page_id", "url", "size", "sha1", "refers_to"))
            bodies = piece.column("html").fill_null("").cast(pa.binary()).to_pylist()
            made = [
                record(page_id, url, html, size, sha1, refers_to, date)
                for html, page_id, url, size, sha1, refers_to in zip(bodies, *columns, strict=True)
            ]
            yield pa.record_batch({
                "shard": np.searchsorted(starts, piece.column("page_id").to_numpy(), "right") - 1,
                "page_id": piece.column("page_id"), "record": pa.array(made, pa.binary()),
            })

    return run


def _write(folder: str, most: int):
    """Writes the records of whole shards, which come in order, and reports the finished files (see MANIFEST)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        shard, number, path, out = None, 0, "", None
        records, size, digest = 0, 0, hashlib.sha256()

        def finished() -> pa.RecordBatch:
            out.close()
            row = [shard, number, path, records, size, digest.hexdigest()]
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], [c.split()[0] for c in MANIFEST.split(", ")])

        for batch in batches:
            for own, data in zip(batch.column("shard").to_pylist(), batch.column("record"), strict=True):
                if out is None or own != shard or size >= most:
                    if out is not None:
                        yield finished()
                    number = number + 1 if own == shard else 0
                    shard, records, size, digest = own, 0, 0, hashlib.sha256()
                    path = f"{shard:08d}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                data = data.as_buffer()
                out.write(data)
                digest.update(data)
                records, size = records + 1, size + len(data)
        if out is not None:
            yield finished()

    return run


def _name(source: str, target: str):
    """Gives finished files their final names; done again after a loss, it finds them there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, source_root), (_, target_root) = file_system(source), file_system(target)
        for batch in batches:
            names = []
            for shard, number, path in zip(*(batch.column(c).to_pylist() for c in ("shard", "file", "path")), strict=True):
                names.append(f"pages-{shard:08d}-{number:04d}.warc.gz")
                if store.get_file_info(f"{source_root}/{path}").type != fs.FileType.NotFound:
                    store.move(f"{source_root}/{path}", f"{target_root}/{names[-1]}")
            yield batch.set_column(batch.schema.get_field_index("path"), "path", pa.array(names, pa.string()))

    return run


def write_archives(
    pages: DataFrame, folder: str, date: str, least: int = 0, shard_bytes: int = 1 << 30, file_bytes: int = 1 << 27
) -> DataFrame:
    """Write all pages to ``folder`` and return its manifest: (shard, file, path, records, bytes, sha256).

    ``pages`` has a unique ``page_id``, a ``url`` and an ``html``; null html is
    empty, and without a url the record names none.  ``folder`` is new, and in
    a store that all machines share.  ``date`` goes into every record, as
    ``2024-03-04T00:00:00Z``.  Of pages with equal content of ``least`` bytes
    or more, that with the smallest page_id has it and the others refer to it.
    White space and control characters in a url are written as %XX.
    A file ends once it has ``file_bytes``, and at the end of its shard, which
    holds pages of about ``shard_bytes``; the driver keeps one number for each
    shard.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select("page_id", "url", "html")
    known = stored(described(pages))
    starts = shard_starts(known, shard_bytes)
    refers_to = few(stored(revisits(known, least)))
    html = F.coalesce("html", F.lit("")).cast("binary")
    made = pages.withColumns({"size": F.octet_length(html).cast("long"), "sha1": F.sha1(html)}).join(refers_to, "page_id", "left").mapInArrow(
        _records(starts, date), "shard long, page_id long, record binary"
    )
    store, root = file_system(folder)
    unfinished = f"_unfinished-{uuid.uuid4().hex}"
    store.create_dir(f"{root}/{unfinished}", recursive=True)
    made.repartition("shard").sortWithinPartitions("shard", "page_id").select("shard", "record").mapInArrow(
        _write(f"{folder}/{unfinished}", file_bytes), MANIFEST
    ).write.parquet(f"{folder}/_finished")
    finished = spark.read.parquet(f"{folder}/_finished")
    finished.mapInArrow(_name(f"{folder}/{unfinished}", folder), MANIFEST).write.parquet(f"{folder}/_manifest")
    store.delete_dir(f"{root}/{unfinished}")  # with what lost tasks have left
    return spark.read.parquet(f"{folder}/_manifest")


def _number(uri: str | None) -> int | None:
    return int(uri[len("<urn:page:"):-1]) if uri else None


RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"


def _read(folder: str, with_html: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        schema = pa.schema({
            "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
            "refers_to": pa.int64(), **({"html": pa.string()} if with_html else {}),
        })
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{path}", compression=None) as file:
                for headers, head, payload in read_records(file):
                    revisit = headers["WARC-Type"] == "revisit"
                    length = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and (length != len(payload) or digest != base32(hashlib.sha1(payload).hexdigest())):
                        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
                    row = (
                        _number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], length, digest,
                        _number(headers.get("WARC-Refers-To")),
                    )
                    rows.append((*row, None if revisit else payload.decode("utf-8", "replace")) if with_html else row)
                    size += len(payload) if with_html else 100
                    if size > 1 << 22:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return run


def read_archives(spark: SparkSession, folder: str, with_html: bool = False) -> DataFrame:
    """The records of all files in the manifest of ``folder``, file by file; see RECORDS for the columns.

    Digests are checked, and a damaged record is an error.  ``with_html`` adds
    the content, which is null for a revisit.
    """
    ship_package(spark)
    files = spark.read.parquet(f"{folder}/_manifest").select("path").repartition("path")
    return files.mapInArrow(_read(folder, with_html), f"{RECORDS}, html string" if with_html else RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives in the work folder, and list the records that are read back."""
    target = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(os.path.join(folder, "pages.parquet")), target, "2024-03-04T00:00:00Z")
    return read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
