"""Writing pages as WARC archives in deterministic shards, and reading them back.

Pages are sorted by ``page_id`` and cut into shards by the running total of their
bytes.  A shard is known by its first ``page_id``, so a page finds its shard without a join and its
text is shuffled once.  A shard is one task, which streams its records in order
into gzip files and begins a new file once one has reached its size.  A file is written under a temporary
name and then moved to its final one; a manifest written last lists all of
them, and readers open only what it names.  Records hold nothing that changes
between runs, so a task that runs again leaves the same bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widecell.llm.common import stored

#: Payloads smaller than this are always written in full.
LEAST_REVISIT_BYTES = 100
#: Every task gets the first id of each shard; beyond this many, shards grow instead.
MOST_SHARDS = 50_000
#: About what a record's headers take; they count, so that many empty pages don't make one large shard.
HEADER_BYTES = 600

_MANIFEST = "file string, records long, bytes long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with the page as an HTTP response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": page_id,
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(refers_to),
            "Refers-To-Page-ID": refers_to,
        }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _revisits(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload an earlier page has.

    Only ids and digests move, and counting combines inside each task first.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    large = known.where(F.col("size") >= LEAST_REVISIT_BYTES)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    shared = stored(shared.where("refers_to < last").drop("last"), "shared-payloads")
    return large.join(shared, "digest").where("page_id > refers_to").groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))


def shard_starts(pages: DataFrame, shard_bytes: int) -> list[int]:
    """The first ``page_id`` of each shard, ascending.

    A shard ends with the page that takes it to ``shard_bytes`` or beyond.
    Totals run inside range partitions, and one row for each partition carries them on.
    """
    size = F.sum(F.coalesce(F.octet_length("html"), F.lit(0)).cast("long") + HEADER_BYTES)
    sizes = pages.groupBy("page_id").agg(size.alias("size")).orderBy("page_id").withColumn("part", F.spark_partition_id())
    sizes = stored(sizes, "page-sizes")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("before"))
    shard_bytes = max(shard_bytes, -(-(parts.agg(F.sum("before")).first()[0] or 0) // MOST_SHARDS))

    def earlier(column: str, order: Window) -> Column:
        return F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = parts.withColumn("before", earlier("before", Window.orderBy("part")))
    begin = F.col("before") + earlier("size", Window.partitionBy("part").orderBy("page_id"))
    begins = sizes.join(parts, "part").select("page_id", begin.alias("begin"))
    firsts = begins.groupBy(F.expr(f"begin div {shard_bytes}")).agg(F.min("page_id").alias("page_id"))
    return sorted(r["page_id"] for r in firsts.collect())


def shard_of(page_id: Column, firsts: list[int]) -> Column:
    """The number of the last of the ascending ``firsts`` at or below ``page_id``, by binary search."""
    starts = F.lit(firsts)

    def step(found: Column, width: Column) -> Column:
        further = found + width
        return F.when((further < len(firsts)) & (F.get(starts, further) <= page_id), further).otherwise(found)

    widths = [1 << bit for bit in reversed(range(len(firsts).bit_length()))]
    return F.aggregate(F.lit(widths), F.lit(0), step)


def write_archive(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = 64 << 20, file_bytes: int = 32 << 20
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder`` and return the manifest.

    A null html is an empty payload.  Of pages with equal payloads of 100
    bytes or more, the one with the smallest ``page_id`` is written in full and the
    others refer to it.  Rows repeated under one ``page_id`` are written each;
    rows without one are left out, since nothing could refer to them.

    ``folder`` must be new, and a place that all executors reach, given as a
    path or as a URI that Arrow opens.
    """
    pages = pages.where(F.col("page_id").isNotNull()).select(F.col("page_id").cast("long"), "url", "html")
    firsts = shard_starts(pages, shard_bytes) or [0]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows, shard, number, out = [], None, 0, None
        revisit, first = None, None

        def close() -> None:
            nonlocal out, number
            if out:
                stream, draft, count, written = out
                stream.close()
                name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                store.move(draft, f"{root}/{name}")
                rows.append({"file": name, "records": count, "bytes": written})
                out, number = None, number + 1

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("shard", "page_id", "url", "html", "refers_to"))):
                own, page_id, url, html, refers_to = (x.as_py() for x in row)
                if refers_to is not None:  # comes before the page that it is about
                    revisit, first = page_id, refers_to
                    continue
                if own != shard:
                    close()
                    shard, number = own, 0
                if not out:
                    draft = f"{root}/.writing-{uuid.uuid4().hex}"
                    out = [store.open_output_stream(draft, compression=None), draft, 0, 0]
                payload = (html or "").encode()
                member = gzip.compress(
                    record(page_id, url, payload, hashlib.sha256(payload).hexdigest(), first if page_id == revisit else None, date),
                    6, mtime=0,
                )
                out[0].write(member)
                out[2:] = out[2] + 1, out[3] + len(member)
                if out[3] >= file_bytes:
                    close()
        close()
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
        )

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = pages.unionByName(_revisits(pages), allowMissingColumns=True).withColumn("shard", shard_of(F.col("page_id"), firsts))
    order = "shard", "page_id", F.col("refers_to").asc_nulls_last(), "url", "html"
    ordered = rows.repartitionById(len(firsts), "shard").sortWithinPartitions(*order)
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(": ")
            fields[name] = value.rstrip("\r\n")
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive below ``folder`` says of every page, its payload checked against its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for fields, block in read_records(io.BufferedReader(stream)):
                        digest, size = fields["WARC-Payload-Digest"].partition(":")[2], int(fields["Payload-Length"])
                        if fields["WARC-Type"] == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            if hashlib.sha256(payload).hexdigest() != digest or len(payload) != size:
                                raise ValueError(f"damaged record of page {fields['Page-ID']} in {name}")
                        refers_to = fields.get("Refers-To-Page-ID")
                        rows.append((
                            int(fields["Page-ID"]), size, digest, fields["WARC-Type"], refers_to and int(refers_to)
                        ))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, _RECORD)
