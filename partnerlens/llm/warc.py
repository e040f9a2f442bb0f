"""Writing pages as WARC archives, and reading them back.

Pages are sorted by id and cut into shards of equal row counts, however the ids lie.
A task writes the shards it gets one record at a time, so no more than one page is in
memory, and starts a new file when the compressed size reaches a limit.  A shard's
files hold the same bytes on every run.  They are written under a temporary name and
renamed when whole, so a task that is lost and run again replaces files with equal
ones.  A manifest beside the archives lists what was committed.  Readers open the files
it names and no others, and fail if one is missing or incomplete.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.common import read_table, saved
from partnerlens.session import fresh_checkpoint_path

# Payloads of at least so many bytes are stored once.
MIN_SHARED_BYTES = 1000
PAGES_PER_SHARD = 500
# Very large tables get larger shards instead of more, as every task holds the ids
# at which shards begin.
MOST_SHARDS = 100_000
# Compressed bytes at which a file is closed.
FILE_BYTES = 64 << 20
# A fixed date keeps the archives the same from run to run.
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "manifest.parquet"
# Bytes of pages handed on at once by the reader.
BATCH_BYTES = 16 << 20
MANIFEST_COLUMNS = "file string, records long, bytes long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with the record of a page; a revisit has HTTP headers alone."""
    again = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if again else payload)
    fields = [("WARC-Type", "revisit" if again else "response"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", DATE), ("WARC-Target-URI", " ".join((url or "urn:page:%s" % page_id).split())),
              ("WARC-Payload-Digest", "sha1:" + b32encode(bytes.fromhex(digest)).decode()),
              ("WARC-Block-Digest", "sha1:" + b32encode(hashlib.sha1(block).digest()).decode()),
              ("X-Page-ID", page_id), ("X-Payload-Length", len(payload))]
    if again:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(refers_to)), ("X-Refers-To-Page", refers_to)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 5, mtime=0)


def records(archive: io.IOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an open archive, one at a time."""
    with gzip.open(archive) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError("a record must start with its version")
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = file.read(int(fields["Content-Length"]))
            digest = "sha1:" + b32encode(hashlib.sha1(block).digest()).decode()
            if digest != fields["WARC-Block-Digest"]:
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
            file.read(4)
            yield fields, block


class _Shard:
    """Writes the files of one shard."""

    def __init__(self, store: fs.FileSystem, folder: str, shard: int):
        self.store, self.folder, self.shard, self.part, self.file = store, folder, shard, 0, None

    def add(self, data: bytes) -> None:
        if self.file is None:
            self.name = f"{self.folder}/pages-{self.shard:08d}-{self.part:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.file, self.count, self.size = self.store.open_output_stream(self.temporary), 0, 0
        self.file.write(data)
        self.count, self.size = self.count + 1, self.size + len(data)

    def commit(self) -> tuple[str, int, int]:
        self.file.close()
        self.store.move(self.temporary, self.name)
        self.file, self.part = None, self.part + 1
        return self.name.rpartition("/")[2], self.count, self.size


def shard_of(pages: DataFrame, pages_per_shard: int) -> Column:
    """The shard of a row with ``page_id`` and ``digest``, from exact ranks of the ids.

    Rows that repeat an id share a shard.  Rows without an id have no place in the order
    and are spread over the first shards by their digest.
    """
    total, named = pages.agg(F.count("*"), F.count("page_id")).first()
    size = max(pages_per_shard, -(-total // MOST_SHARDS))
    ordered = saved(pages.where(F.col("page_id").isNotNull()).select("page_id").sort("page_id"))
    # a row's number is its partition's, shifted by 33 bits, and its place in there
    place = F.monotonically_increasing_id()
    placed = ordered.select("page_id", F.shiftright(place, 33).alias("partition"),
                            place.bitwiseAND((1 << 33) - 1).alias("place"))
    counts = {r.partition: r["count"] for r in placed.groupBy("partition").count().collect()}
    before, starts = 0, []
    for partition in sorted(counts):
        starts.append((partition, before))
        before += counts[partition]
    offsets = pages.sparkSession.createDataFrame(starts, "partition long, before long")
    first = (placed.join(F.broadcast(offsets), "partition")
             .where((F.col("before") + F.col("place")) % size == 0).select("page_id"))
    cuts = np.sort(np.array([r.page_id for r in first.collect()], dtype=np.int64))[1:]
    unnamed = -(-(total - named) // size)

    @F.pandas_udf("long")
    def ranged(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(dtype=np.int64), side="right") + unnamed)

    return F.when(F.col("page_id").isNull(), F.pmod(F.xxhash64("digest"), F.lit(max(1, unnamed)))).otherwise(
        ranged(F.coalesce("page_id", F.lit(0)).cast("long")))


def write_archives(pages: DataFrame, path: str, pages_per_shard: int = PAGES_PER_SHARD,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write (page_id, url, html) to the folder ``path`` and return its manifest (file, records, bytes).

    A folder that already has a manifest is left alone and raises an error.

    Of equal payloads of at least ``MIN_SHARED_BYTES``, the page with the largest id
    holds the payload and the others refer to it.  A NULL html is an empty payload.
    Rows that repeat an id are written as often.  Pages without an id come first.
    An empty table gives an empty manifest.
    """
    store, folder = fs.FileSystem.from_uri(path)
    if store.get_file_info(f"{folder}/{MANIFEST}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} already holds archives")
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    keys = rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).select("page_id", "digest")
    shared = keys.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    again = keys.join(shared, "digest").where("page_id < holder").dropDuplicates(["page_id", "digest"])
    # references travel as rows of their own and meet their page in the sorted shard,
    # so the payloads are shuffled once
    both = rows.select("page_id", "digest", F.lit(None).cast("long").alias("holder"), "url", "payload").unionByName(
        again.select("page_id", "digest", F.col("holder").cast("long").alias("holder")), allowMissingColumns=True)
    sorted_rows = both.withColumn("shard", shard_of(rows, pages_per_shard)).repartition("shard").sortWithinPartitions(
        "shard", "page_id", "digest", F.col("holder").desc_nulls_last(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        current, reference, done = None, (None, None, None), []
        for batch in batches:
            for page, digest, holder, url, payload, shard in zip(*(c for c in batch.columns)):
                page, digest, holder, shard = page.as_py(), digest.as_py(), holder.as_py(), shard.as_py()
                if current is None or current.shard != shard:
                    if current is not None and current.file is not None:
                        done.append(current.commit())
                    current = _Shard(store, folder, shard)
                if holder is not None:
                    reference = page, digest, holder
                    continue
                refers_to = reference[2] if reference[:2] == (page, digest) else None
                current.add(record(page, url.as_py(), payload.as_py(), digest, refers_to))
                if current.size >= file_bytes:
                    done.append(current.commit())
        if current is not None and current.file is not None:
            done.append(current.commit())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["file", "records", "bytes"])

    sorted_rows.mapInArrow(write, MANIFEST_COLUMNS).write.parquet(f"{path}/{MANIFEST}")
    return read_manifest(pages.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """(file, records, bytes) of every archive committed to ``path``."""
    return spark.read.schema(MANIFEST_COLUMNS).parquet(f"{path}/{MANIFEST}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, html) per record.

    ``html`` is NULL for a record that refers to another page.  An archive that the
    manifest lists and that is missing, or has another number of records, is an error.
    """
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)],
            names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for name, expected in ((n.as_py(), e.as_py()) for b in batches for n, e in zip(*b.columns)):
            rows, size, count = [], 0, 0
            with store.open_input_stream(f"{folder}/{name}", compression=None) as archive:
                for f, block in records(archive):
                    again = f["WARC-Type"] == "revisit"
                    rows.append((None if f["X-Page-ID"] == "None" else int(f["X-Page-ID"]), int(f["X-Payload-Length"]),
                                 b32decode(f["WARC-Payload-Digest"][5:]).hex(), f["WARC-Type"],
                                 int(f["X-Refers-To-Page"]) if again else None,
                                 None if again else block.partition(b"\r\n\r\n")[2].decode()))
                    size, count = size + len(block), count + 1
                    if size >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            if count != expected:
                raise ValueError(f"{name} holds {count} records instead of {expected}")
            if rows:
                yield batch_of(rows)

    files = read_manifest(spark, path).select("file", "records")
    # a number of its own keeps Spark from joining the few short rows into one task
    tasks = max(1, min(files.count(), 8 * spark.sparkContext.defaultParallelism))
    return files.repartition(tasks, "file").mapInArrow(
        parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives in the shared folder, and read the records back."""
    path = fresh_checkpoint_path(spark, "warc")
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).drop("html")
