"""Web archives: gzipped WARC files with one gzip member for each record.

A page becomes a ``response`` record whose block is an HTTP response with the page as its
payload.  A page whose payload an earlier one has becomes a ``revisit`` record, which
names that response and holds the HTTP headers alone.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurix.llm.scratch import filesystem, new_folder, written
from aurix.llm.text import record_batch, utf8

_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 16


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page_of(record_id: str | None) -> int | None:
    page = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(page) if page else None


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record.  Characters that would end a header are escaped in the URL."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": _SAME}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _members(stream) -> Iterator[bytes]:
    """The content of each gzip member, decompressed as it is read."""
    data = stream.read(_READ)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(_READ)
        yield b"".join(parts)
        data = data or stream.read(_READ)


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record.  The block is cut by
    its content length, and its digest and that of a response's payload must agree."""
    for member in _members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        block, end = rest[: int(fields["content-length"])], rest[int(fields["content-length"]) :]
        if not head.startswith(b"WARC/") or len(block) != int(fields["content-length"]) or end != b"\r\n\r\n":
            raise ValueError("a record does not end where its content length says")
        checks = {"warc-block-digest": block}
        if fields["warc-type"] == "response":
            checks["warc-payload-digest"] = block.partition(b"\r\n\r\n")[2]
        for name, data in checks.items():
            if name in fields and fields[name] != f"sha1:{digest(data)}":
                raise ValueError(f"{name} of {fields['warc-record-id']} does not agree")
        yield fields, block


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0, root: str | None = None) -> DataFrame:
    """Write a record for every row to archives in a new folder under ``root`` (by default
    the shared folder); return their ``path`` and ``n_records``.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    id holds the payload and the others refer to it.  A null payload is empty.  A row without
    an id always holds its payload, as do rows that share the smallest id.
    """
    spark = pages.sparkSession
    folder = new_folder(spark, "archives", root)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    digests = rows.where(F.octet_length("payload") >= min_bytes).select("id", "sha1")
    first = digests.groupBy("sha1").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = digests.join(first, "sha1").where("id != refers_to").select("id", "sha1", "refers_to").distinct()

    def write(batches):
        path, n = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with written(path) as stream:
            for batch in batches:
                for page, url, data, refers_to in zip(*(batch.column(c).to_pylist() for c in ("id", "url")), utf8(batch.column("payload")), batch.column("refers_to").to_pylist()):
                    stream.write(record(page, url, data, refers_to, date))
                    n += 1
        yield record_batch([(path, n)], pa.schema([("path", pa.string()), ("n_records", pa.int64())]))

    archives = rows.join(again, ["id", "sha1"], "left").drop("sha1").mapInArrow(write, "path string, n_records long").collect()
    return spark.createDataFrame(archives, "path string, n_records long")


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Per record: ``id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``.  The size and digest of a revisit are those of the full payload."""
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, place = filesystem(path)
                with store.open_input_stream(place, compression=None) as stream:
                    out = []
                    for fields, block in read_records(stream):
                        size = int(_fields(block.partition(b"\r\n\r\n")[0])["content-length"])
                        out.append((_page_of(fields["warc-record-id"]), fields["warc-target-uri"], size, fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"], _page_of(fields.get("warc-refers-to"))))
                        if len(out) == 10_000:
                            yield record_batch(out, schema)
                            out = []
                    yield record_batch(out, schema)

    spread = archives.select("path").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
