"""WARC records inside ZIP packages, written and read in parallel.

A package holds its WARC file and an index of it as stored (uncompressed) members.
Readers parse the package's central directory, ZIP64 fields included, find where the
two members begin, and fetch single records by their byte range; nothing is unpacked.
Folders may be on any storage that pyarrow's file systems reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.frames import saved

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Index lines that one reading task takes at a time.
BLOCK = 2000
_END, _END64, _LOCATE64, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
_FULL = 0xFFFFFFFF


def open_storage(uri: str):
    """(file system, path) of a URI or a plain path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


@dataclass(frozen=True)
class Member:
    """A stored archive member: where its bytes begin and how many there are."""

    name: str
    start: int
    size: int


def members(source, length: int) -> dict[str, Member]:
    """Members of a ZIP file by name, from its central directory; ``source`` can seek and read."""

    def at(place: int, n: int) -> bytes:
        source.seek(place)
        return source.read(n)

    tail_at = max(0, length - 65_557)
    tail = at(tail_at, length - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("no ZIP directory")
    count, size, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if (count == 0xFFFF or _FULL in (size, start)) and tail[end - 20 : end - 16] == _LOCATE64:
        (record,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        head = at(record, 56)
        if head[:4] != _END64:
            raise ValueError("broken ZIP64 directory")
        count, size, start = struct.unpack("<QQQ", head[32:56])
    directory, found, p = at(start, size), {}, 0
    for _ in range(count):
        if directory[p : p + 4] != _ENTRY:
            raise ValueError("broken ZIP directory")
        method, packed, full, n_name, n_extra, n_note = struct.unpack("<H8xIIHHH", directory[p + 10 : p + 34])
        (local,) = struct.unpack("<I", directory[p + 42 : p + 46])
        name = directory[p + 46 : p + 46 + n_name].decode()
        extra = directory[p + 46 + n_name : p + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(wide) if full == _FULL else full
                packed = next(wide) if packed == _FULL else packed
                local = next(wide) if local == _FULL else local
            extra = extra[4 + n :]
        if method == 0:
            head = at(local, 30)
            if head[:4] != _LOCAL:
                raise ValueError(f"broken ZIP member {name}")
            found[name] = Member(name, local + 30 + sum(struct.unpack("<HH", head[26:30])), packed)
        p += 46 + n_name + n_extra + n_note
    return found


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One compressed record: a response, or a revisit of the page ``first`` with an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    lines += [f"WARC-Refers-To: <urn:page:{first}>"] if first is not None else []
    target = "".join((url or "").split())
    lines += [f"WARC-Target-URI: {target}"] if target else []
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def parse_record(packed: bytes) -> dict:
    """Fields of one compressed record; the digest of a response is taken from its payload."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    told = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != length or payload_digest(payload) != told):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload": payload if response else None,
        "payload_bytes": length, "payload_digest": told, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
    }


def write_packages(pages: DataFrame, folder: str, *, least_revisit_bytes: int = 0) -> DataFrame:
    """Write the pages (page_id, url, html) as packages below ``folder``, one for each partition.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the
    smallest id is a response and the others revisit it. Null html is an empty payload;
    a repeated row of the smallest id is a response too. Returns the path and number of
    records of each package; files that a failed attempt left are in no row of it.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    first = first.withColumnRenamed("digest", "same")
    joined = rows.join(first, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "html",
        F.when((F.octet_length("html") >= least_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("first_id"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = open_storage(folder)
        files.create_dir(base, recursive=True)
        path, index, n, place = f"{base}/{uuid.uuid4().hex}.wacz", [], 0, 0
        with files.open_output_stream(path) as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as out:
                for batch in batches:
                    for page, url, html, earlier in zip(batch["page_id"].astype(object), batch["url"], batch["html"], batch["first_id"].astype(object)):
                        record = warc_record(None if pd.isna(page) else int(page), url, html.encode("utf-8", "surrogatepass"), None if pd.isna(earlier) else int(earlier))
                        out.write(record)
                        index.append((place, len(record)))
                        place, n = place + len(record), n + 1
            with package.open(INDEX, "w", force_zip64=True) as out:
                for start in range(0, n, BLOCK):
                    out.write("".join(json.dumps({"offset": a, "length": b}) + "\n" for a, b in index[start : start + BLOCK]).encode())
        yield pd.DataFrame({"path": [path], "records": [n]})

    # Ids as decimals would lose digits in pandas where some are null; text keeps them.
    typed = joined.withColumns({c: F.col(c).cast("string") for c in ("page_id", "first_id")})
    return saved(typed.mapInPandas(write, "path string, records long"), "packages")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """All records of the packages (path, records), each fetched by its byte range."""
    blocks = packages.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("records") - 1), F.lit(BLOCK))).alias("block"))
    blocks = blocks.repartition(packages.sparkSession.sparkContext.defaultParallelism * 2, "path", "block")
    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = open_storage(folder)
        for batch in batches:
            for path, block in zip(batch["path"], batch["block"]):
                with files.open_input_file(path) as source:
                    found = members(source, source.size())
                    records, listed = found[RECORDS], found[INDEX]
                    source.seek(listed.start)
                    lines = source.read(listed.size).splitlines()[block : block + BLOCK]
                    for start in range(0, len(lines), 200):
                        rows = []
                        for line in lines[start : start + 200]:
                            place = json.loads(line)
                            source.seek(records.start + place["offset"])
                            rows.append(parse_record(source.read(place["length"])))
                        yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})

    return blocks.mapInPandas(read, schema)
