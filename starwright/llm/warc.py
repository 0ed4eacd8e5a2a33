"""WARC archives: writing records with revisits for equal payloads, and reading them in chunks.

Payloads larger than a segment are written as a first record and continuation records, so that no task writes a
large record whole. Readers return a row for each chunk of a payload with the digest of everything up to there.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.storage import new_folder, stored

ID_PREFIX = "urn:record:"
#: Rows and bytes that a reading task gathers before it passes them on.
ROWS, BYTES = 2000, 1 << 24


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    segment_bytes: int = 1 << 20,
    least_revisit_bytes: int = 100,
) -> None:
    """Write a record for every row into gzipped WARC files below ``path``.

    Of rows with equal payloads of at least ``least_revisit_bytes``, those with the smallest id hold the payload
    (``response``); the others are ``revisit`` records that refer to it. A NULL payload is empty, a NULL URL has
    no header, and line breaks inside a URL are percent-encoded.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    equal = rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest")
    equal = equal.agg(F.min("id").alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored(equal, "equal-payloads"), "digest", "left")
    revisit = F.col("origin").isNotNull() & ~F.col("id").eqNullSafe(F.col("origin"))

    kept = F.when(revisit, 0).otherwise(F.col("size"))
    segments = F.sequence(F.lit(0), F.greatest(kept - 1, F.lit(0)), F.lit(segment_bytes))
    rows = rows.withColumns({"revisit": revisit, "kept": kept})
    rows = rows.select("*", F.posexplode(segments).alias("segment", "begin"))
    first, many = F.col("segment") == 0, F.col("kept") > segment_bytes
    last = F.col("begin") + segment_bytes >= F.col("kept")

    def header(name: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    def record(number: Column) -> Column:
        return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    http = header("Content-Length", F.col("size"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), http, F.lit("\r\n"))
    part = F.expr(f"substring(payload, begin + 1, least({segment_bytes}, kept - begin))")
    block = F.concat(F.when(first, http).otherwise("").cast("binary"), part)
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", kind),
        header("WARC-Record-ID", record(F.concat_ws("/", "id", F.when(~first, F.col("segment"))))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"), first),
        header("WARC-Profile", profile, F.col("revisit")),
        header("WARC-Refers-To", record(F.col("origin")), F.col("revisit")),
        header("WARC-Segment-Number", F.col("segment") + 1, many),
        header("WARC-Segment-Origin-ID", record(F.col("id")), ~first),
        header("WARC-Segment-Total-Length", F.octet_length(http) + F.col("size"), many & last),
        header("Content-Type", F.lit("application/http; msgtype=response"), first),
        header("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
    )
    # The writer ends each row with the line feed that ends a record.
    rows = rows.withColumn("block", block)
    rows = rows.select(F.concat(head.cast("binary"), "block", F.lit(b"\r\n\r")).cast("string").alias("value"))
    rows.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def headers(source: io.BufferedReader) -> dict[str, str]:
    """Named fields up to an empty line, by lower-case name."""
    found = {}
    while (line := source.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def payload_chunks(source: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    """The chunks of all payloads in a WARC stream, in order. Of each payload, one chunk is in memory at a time."""
    held: dict | None = None
    digest = hashlib.sha256()
    while version := source.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = headers(source)
        left = int(fields["content-length"])
        kind, record_id = fields.get("warc-type", ""), fields.get("warc-record-id", "").strip("<>")
        size = None
        if kind == "continuation" and held and fields.get("warc-segment-origin-id", "").strip("<>") == held["record_id"]:
            chunk, begun = held, held["payload_bytes"]
        else:
            if held:
                yield held | {"is_last": True}
            held, digest, begun = None, hashlib.sha256(), 0
            chunk = {
                "record_id": record_id,
                "record_type": kind,
                "target_uri": fields.get("warc-target-uri"),
                "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                "declared_digest": fields.get("warc-payload-digest"),
                "chunk_number": -1,
            }
            if fields.get("content-type", "").startswith("application/http") and left:
                status = source.readline()
                start, http = len(status), {}
                while start < left and (line := source.readline()):
                    start += len(line)
                    if not line.strip():
                        break
                    name, _, value = line.decode("latin-1").partition(":")
                    http[name.strip().lower()] = value.strip()
                left -= start
                size = http.get("content-length")
        if kind == "revisit":
            own = (chunk["declared_digest"] or "").removeprefix("sha256:")
            held = chunk | {"chunk_number": 0, "data": b"", "payload_bytes": int(size or 0), "digest": own or None}
            source.read(left)
            continue
        while left or not held:
            data = source.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"record {record_id} is cut short")
            if held:
                yield held | {"is_last": False}
            left -= len(data)
            begun += len(data)
            digest.update(data)
            number = chunk["chunk_number"] + 1
            chunk = held = chunk | {"chunk_number": number, "data": data, "payload_bytes": begun, "digest": digest.hexdigest()}
    if held:
        yield held | {"is_last": True}


SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, declared_digest string, "
    "chunk_number int, data binary, payload_bytes long, digest string, is_last boolean"
)


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """A row for each chunk of each payload in the WARC files (plain or gzipped) below ``path``.

    ``record_id`` and ``chunk_number`` (from 0) name a chunk. ``payload_bytes`` and ``digest`` (SHA-256) cover the
    payload up to its end, so the row with ``is_last`` has those of the whole. An empty payload has one empty
    chunk. A revisit has one too, with the length and digest of the payload that it refers to. Without
    ``with_data`` the bytes are read and digested but not returned.
    """
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    shape = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x.as_py() for batch in batches for x in batch.column(0)):
            if name.startswith("file:/") and not name.startswith("file://"):
                name = name.replace("file:", "file://", 1)
            store, place = pyarrow.fs.FileSystem.from_uri(name)
            rows, held = [], 0
            with store.open_input_stream(place, compression="gzip" if place.endswith(".gz") else None) as stream:
                for chunk in payload_chunks(io.BufferedReader(stream, 1 << 20), chunk_bytes):
                    rows.append(chunk if with_data else chunk | {"data": None})
                    held += len(rows[-1]["data"] or b"")
                    if len(rows) >= ROWS or held >= BYTES:
                        yield pa.RecordBatch.from_pylist(rows, shape)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, shape)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc,txt}").load(path).select("path")
    return files.mapInArrow(run, SCHEMA)


def record_number(record_id: str) -> Column:
    """The id that a record of ``write_archives`` was written for, as a long."""
    return F.expr(f"try_cast(substring({record_id}, {len(ID_PREFIX) + 1}) as bigint)")


def run_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's record as read back from WARC files written from the whole crawl."""
    path = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return read_chunks(spark, path, with_data=False).where("is_last").select(
        record_number("record_id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        record_number("refers_to").alias("refers_to"),
        "target_uri",
    )
