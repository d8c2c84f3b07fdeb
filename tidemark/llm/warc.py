"""WARC archives: write pages, normalise whole-file gzip streams, read single records.

Some crawlers compress a whole archive as one gzip stream, in which no record can be
read without inflating everything before it. ``normalise`` inflates such a file once,
writes every record as a gzip member of its own and puts an offset index beside it.
Records whose payload another record already holds become revisit records on the way.

Archives are written through pyarrow's file systems (local folders, s3://, gs://,
hdfs://). Every task attempt writes to new names and only the files that finished tasks
report are read, so a lost executor leaves at most unused files.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import store, without, work_folder

#: Payloads below this many bytes are always stored in full.
LEAST_SHARED_BYTES = 1000
#: A new archive is begun after so many uncompressed bytes.
ARCHIVE_BYTES = 256 << 20
_RECORD_ID = "urn:page:"
_DATE = "1970-01-01T00:00:00Z"


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    # file:/x, as Hadoop writes local paths, isn't a URI that pyarrow takes
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _http(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % payload_bytes
    )


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


class _Inflater:
    """Reads a gzip file of one or many members forwards, a chunk at a time."""

    def __init__(self, file, chunk: int = 1 << 20):
        self.file, self.chunk, self.buffer = file, chunk, bytearray()
        self.stream, self.rest = zlib.decompressobj(31), b""

    def _more(self) -> bool:
        data = self.rest or self.file.read(self.chunk)
        if not data:
            return False
        if self.stream.eof:
            self.stream = zlib.decompressobj(31)
        self.buffer += self.stream.decompress(data)
        self.rest = self.stream.unused_data
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and with ``mark``; None at the end of the file."""
        seen = 0
        while (at := self.buffer.find(mark, seen)) < 0:
            seen = max(0, len(self.buffer) - len(mark))
            if not self._more():
                return None
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.buffer) < n:
            if not self._more():
                raise ValueError("the archive ends within a record")
        out = bytes(self.buffer[:n])
        del self.buffer[:n]
        return out


def _records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    stream = _Inflater(file)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        lines = head.decode().strip().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        block = stream.take(int(fields.pop("Content-Length")))
        stream.take(4)
        yield fields, block


def write_streams(pages: DataFrame, folder: str, key: str, url: str, payload: str) -> DataFrame:
    """Write one response record per page into archives that are single gzip streams.

    A null payload is stored as an empty one, a null URL as about:blank. Returns where
    each record lies (archive, record: its number there), with page_id, payload_bytes
    and payload_digest (SHA-1, hexadecimal).
    """
    schema = "archive string, record long, page_id long, payload_bytes long, payload_digest string"

    def run(batches):
        system, base = _locate(folder)
        system.create_dir(base, recursive=True)
        out = None
        for batch in batches:
            rows = []
            for page, address, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if out is None:
                    name, n, size = f"stream-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, deflate = system.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(4, wbits=31)
                body = (text or "").encode()
                digest = hashlib.sha1(body).hexdigest()
                address = "".join((address or "about:blank").split())
                fields = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": f"<{_RECORD_ID}{'' if page is None else page}>",
                    "WARC-Date": _DATE,
                    "WARC-Target-URI": address,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "Content-Type": "application/http; msgtype=response",
                }
                data = _record(fields, _http(len(body)) + body)
                out.write(deflate.compress(data))
                rows.append((name, n, page, len(body), digest))
                n, size = n + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.write(deflate.flush())
                    out.close()
                    out = None
            yield _batch(rows, ["string", "int64", "int64", "int64", "string"], schema)
        if out is not None:
            out.write(deflate.flush())
            out.close()

    columns = [F.col(key).cast("long"), F.col(url).cast("string"), F.col(payload).cast("string")]
    return pages.select(*columns).mapInArrow(run, schema)


def _batch(rows: list[tuple], kinds: list[str], schema: str) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _spread(rows: DataFrame) -> DataFrame:
    """Deal rows out by archive into a fixed number of partitions."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "archive")


def repeated_payloads(records: DataFrame) -> DataFrame:
    """Records whose payload a record with a larger page_id holds too, with that page_id.

    Only payloads of LEAST_SHARED_BYTES and more count. Of repeated rows of the largest
    page_id, the first in the archives holds the payload.
    """
    long = records.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
    order = F.struct(F.col("page_id"), F.col("archive"), (-F.col("record")).alias("back"))
    holders = long.groupBy("payload_digest").agg(F.max(order).alias("holder"), F.count("*").alias("n"))
    # a digest of which a third of all rows may be copies: adaptive execution splits its side of the join
    return (
        long.join(holders.where("n > 1"), "payload_digest")
        .where((F.col("archive") != F.col("holder.archive")) | (F.col("record") != -F.col("holder.back")))
        .select("archive", "record", F.col("holder.page_id").alias("refers_to"))
    )


def normalise(records: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive with one gzip member per record and an offset index beside it.

    ``records`` is what ``write_streams`` returned. Each archive is read forwards once.
    Its index, ``NAME.idx``, has a line for each record: offset, length and record ID.
    Returns archive, offset and length of every record.
    """
    schema = "archive string, offset long, length long"
    revisits = repeated_payloads(records)
    archives = records.select("archive").distinct().withColumn("record", F.lit(None).cast("long"))
    work = archives.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits)
    # the rows are few but stand for whole archives, so their partitions mustn't be merged by size
    work = _spread(work)

    def run(table: pa.Table) -> pa.Table:
        name = table.column("archive")[0].as_py()
        refers = {r: p for r, p in zip(table.column("record").to_pylist(), table.column("refers_to").to_pylist()) if r is not None}
        system, base = _locate(folder)
        new = f"records-{uuid.uuid4().hex}.warc.gz"
        rows, lines, offset = [], [], 0
        with system.open_input_stream(f"{base}/{name}", compression=None) as source, system.open_output_stream(f"{base}/{new}", compression=None) as out:
            for n, (fields, block) in enumerate(_records(source)):
                if n in refers:
                    block = block[: block.index(b"\r\n\r\n") + 4]
                    fields |= {
                        "WARC-Type": "revisit",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        "WARC-Refers-To": f"<{_RECORD_ID}{refers[n]}>",
                    }
                deflate = zlib.compressobj(6, wbits=31)
                member = deflate.compress(_record(fields, block)) + deflate.flush()
                out.write(member)
                rows.append((new, offset, len(member)))
                lines.append(f"{offset}\t{len(member)}\t{fields['WARC-Record-ID']}\n")
                offset += len(member)
        with system.open_output_stream(f"{base}/{new}.idx", compression=None) as index:
            index.write("".join(lines).encode())
        return pa.Table.from_batches([_batch(rows, ["string", "int64", "int64"], schema)])

    return work.groupBy("archive").applyInArrow(run, schema)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read records by the offsets in ``index``, each without its neighbours.

    Returns page_id, url, payload (null for a revisit), payload_bytes and payload_digest
    of the full payload, record_type and refers_to. A payload that doesn't have the
    digest of its header raises an error.
    """
    schema = (
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long"
    )

    def number(record_id: str | None) -> int | None:
        digits = (record_id or "").strip("<>").removeprefix(_RECORD_ID)
        return int(digits) if digits else None

    def run(batches):
        system, base = _locate(folder)
        opened, file = None, None
        for batch in batches:
            rows = []
            for name, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if name != opened:
                    opened, file = name, system.open_input_file(f"{base}/{name}")
                file.seek(offset)
                fields, block = next(_records(pa.BufferReader(file.read(length))))
                at = block.index(b"\r\n\r\n") + 4
                n = int(block[:at].rpartition(b"Content-Length: ")[2])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                payload = block[at:] if fields["WARC-Type"] == "response" else None
                if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{name} at {offset}: the payload doesn't match its digest")
                rows.append(
                    (number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], payload, n, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To")))
                )
            kinds = ["int64", "string", "binary", "int64", "string", "string", "int64"]
            yield _batch(rows, kinds, schema)

    return _spread(index.select("archive", "offset", "length")).mapInArrow(run, schema)


def archive_pages(
    pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html", folder: str | None = None
) -> DataFrame:
    """Archive ``pages``, normalise the archives and read every record back.

    The columns are those of ``read_records``. Repeated rows give repeated records, an
    empty table none. ``folder`` must be shared by all executors; without it, a new one
    below spark.checkpoint.dir is used.
    """
    folder = folder or work_folder(pages.sparkSession, "warc")
    written = store(write_streams(pages, folder, key, url, payload), "warc-records")
    index = store(normalise(written, folder), "warc-index")
    return read_records(index, folder)


def page_digests(pages: DataFrame) -> DataFrame:
    """What the archives of ``pages`` hold for each page, without the payloads."""
    return without(archive_pages(pages), ["payload", "url"])
