"""Web archives that can be read record by record.

An archive compressed as one gzip stream has to be inflated from the start to
reach any record.  ``normalise`` inflates such a file once, rewrites every
record as a gzip member of its own and writes the members' offsets beside it, so
that readers inflate only the records they want.

``write_pages`` makes archives from a table of pages.  Of pages with equal
payloads one is written out and the others refer to it.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.storage import new_folder, store

END = "\r\n\r\n"
_PACKED, _BLOCK = 1 << 16, 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 31


def _open_store(uri: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark prints it, and the path in it."""
    return FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def _record(kind: Column, fields: dict[str, Column], payload: Column) -> Column:
    """A record's header and payload; the text writer adds the closing blank lines."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), payload)


def write_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row (``page_id``, ``url``, ``html``) to gzip archives in ``folder``.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest page id is a ``response``; the others are ``revisit`` records that
    name it and carry no payload.  Smaller payloads are always responses.

    A NULL html is an empty payload.  Rows repeating the smallest id with the
    same payload are all responses.  Rows without an id refer to the smallest id
    if there is one, else they are responses.
    """
    page, html = F.col("page_id").cast("string"), F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    copied = (
        rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    payload = F.when(again, F.lit("")).otherwise(F.col("html"))
    fields = {
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(page, F.lit("")), F.lit(">")),
        "WARC-Profile": F.when(again, F.lit(SAME_PAYLOAD)),
        "WARC-Refers-To": F.when(again, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Payload-Length": F.octet_length("html").cast("string"),
        "Content-Type": F.lit("text/html"),
    }
    records = rows.join(copied.hint("shuffle_hash"), "digest", "left").select(
        _record(F.when(again, "revisit").otherwise("response"), fields, payload)
    )
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", 200_000).text(folder)


class _Inflated:
    """Forward-only reader of a gzip file's content, whatever its members; holds about a block of it."""

    def __init__(self, raw: BinaryIO) -> None:
        self.raw, self.inflate = raw, zlib.decompressobj(_GZIP)
        self.held, self.at = b"", 0

    def _more(self) -> bool:
        """Inflate another block behind what is held and not yet read."""
        block = b""
        while not block:
            packed = self.inflate.unconsumed_tail
            if self.inflate.eof:
                packed, self.inflate = self.inflate.unused_data, zlib.decompressobj(_GZIP)
            packed = packed or self.raw.read(_PACKED)
            block = self.inflate.decompress(packed, _BLOCK) if packed else self.inflate.flush()
            if not packed and not block:
                return False
        self.held, self.at = self.held[self.at :] + block, 0
        return True

    def header(self) -> bytes | None:
        """Up to and with the next blank line; None at the end of the file."""
        looked = 0
        while (end := self.held.find(b"\r\n\r\n", self.at + looked)) < 0:
            looked = max(0, len(self.held) - self.at - 3)
            if not self._more():
                if self.held[self.at :].strip():
                    raise ValueError("the archive ends inside a record's header")
                return None
        out, self.at = self.held[self.at : end + 4], end + 4
        return out

    def read(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes in blocks."""
        while n:
            if self.at == len(self.held) and not self._more():
                raise ValueError("the archive ends inside a record")
            block = self.held[self.at : self.at + n]
            self.at += len(block)
            n -= len(block)
            yield block


def fields_of(header: bytes) -> dict[str, str]:
    """A record header's named fields, names in lower case."""
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if value}


def rewrite(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Copy records from one gzip stream to members of their own; returns their number.

    ``index`` gets a JSON line per record with its offset, length, id and type.
    """
    stream, offset, n = _Inflated(source), 0, 0
    while (header := stream.header()) is not None:
        fields = fields_of(header)
        pack, length = zlib.compressobj(6, zlib.DEFLATED, _GZIP), 0
        for block in chain([header], stream.read(int(fields["content-length"]))):
            length += target.write(pack.compress(block))
        if b"".join(stream.read(4)) != b"\r\n\r\n":
            raise ValueError("a record does not end where its length says")
        length += target.write(pack.compress(b"\r\n\r\n") + pack.flush())
        entry = {"offset": offset, "length": length, "id": fields["warc-record-id"], "type": fields["warc-type"]}
        index.write(json.dumps(entry).encode() + b"\n")
        offset, n = offset + length, n + 1
    return n


def normalise(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Rewrite every gzip archive in ``folder`` into ``target``, one member per record.

    Returns ``(archive, index, records)`` per archive.  Archives are streamed,
    so their size does not matter.  Each attempt of a task writes files of its
    own and only those of the successful one are listed, so a repeated or lost
    task does no harm.  Empty archives give archives without records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_, root = _open_store(target)
        store_.create_dir(root, recursive=True)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = f"{uuid.uuid4().hex}.warc.gz"
                from_, own = _open_store(path)
                with (
                    from_.open_input_stream(own, compression=None) as source,
                    store_.open_output_stream(f"{root}/{name}", compression=None) as packed,
                    store_.open_output_stream(f"{root}/{name}.idx", compression=None) as index,
                ):
                    n = rewrite(source, packed, index)
                yield pa.RecordBatch.from_pylist([{"archive": f"{target}/{name}", "index": f"{target}/{name}.idx", "records": n}])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    dealt = files.repartition(max(1, files.count()))
    return store(dealt.mapInArrow(run, "archive string, index string, records long"), "archives").rows


def read_record(archive: BinaryIO, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of the record at an offset."""
    archive.seek(offset)
    header, _, rest = zlib.decompress(archive.read(length), _GZIP).partition(b"\r\n\r\n")
    fields = fields_of(header)
    return fields, rest[: int(fields["content-length"])]


_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
])


def read_pages(archives: DataFrame) -> DataFrame:
    """What the records of normalised archives say, read through their offset indexes.

    A response's length and digest are taken from its payload, a revisit's from
    its header, which describes the payload it stands for.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                files, path = _open_store(archive)
                held: list[tuple] = []
                with files.open_input_file(path) as packed, files.open_input_stream(_open_store(index)[1], compression=None) as entries:
                    for line in entries.read().splitlines():
                        at = json.loads(line)
                        fields, payload = read_record(packed, at["offset"], at["length"])
                        size, digest = len(payload), sha256(payload).hexdigest()
                        if at["type"] == "revisit":
                            size, digest = int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
                        held.append((number(at["id"]), size, digest, at["type"], number(fields.get("warc-refers-to")), fields.get("warc-target-uri")))
                for low in range(0, len(held), 5000):
                    columns = zip(*held[low : low + 5000], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RECORDS.types, strict=True)], schema=_RECORDS)

    dealt = archives.select("archive", "index").repartition(max(1, archives.count()))
    return dealt.mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    )


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive a table of pages, normalise the archives and read them back, one row per page."""
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "warc")
    write_pages(pages, f"{folder}/streams")
    return read_pages(normalise(spark, f"{folder}/streams", f"{folder}/records"))
