"""Web pages as WARC archives, and a normaliser for archives that were gzipped whole.

Many tools gzip an archive as one stream, which can only be read from its
start.  ``normalise`` inflates each such file once, as a stream, writes every
record as a gzip member of its own and puts an index of offsets beside the new
file.  Any record can then be read alone, by ``read_records``.

Defined cases: a null page text is an empty payload; a null ``url`` gives a
record without target; a null ``page_id`` comes back null; pages that repeat a
``page_id`` are each a record.  Empty tables give no records.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm import frames
from ledgerlane.session import scratch_dir
from ledgerlane.sinks.files import complete_file, open_folder

MIN_SHARED_BYTES = 1000
BROADCAST_ROWS = 400_000
_END = b"\r\n\r\n"
_STEP = 1 << 20
_INDEX = "archive string, offset long, length long, record_id string"


def _lines(*lines: Column | str) -> Column:
    """Header lines, each ended; a null line is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(x) if isinstance(x, str) else x, F.lit("\r\n")), F.lit(""))
                      for x in lines))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files, each gzipped as one stream.

    Of pages with one payload of at least ``MIN_SHARED_BYTES``, the one with
    the largest ``page_id`` is a response; the others are revisits of it and
    carry no payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"),
                         F.sha1(html.cast("binary")).alias("digest"))
    shared = frames.settle(pages.where(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest", "bytes")
                           .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    held = F.broadcast(shared) if frames.is_small(shared, BROADCAST_ROWS) else shared
    revisit = F.coalesce(F.col("page_id") < F.col("first"), F.lit(False))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  F.concat(F.lit("Content-Length: "), F.col("bytes").cast("string")), "")
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(_lines(
        "WARC/1.1", F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), name, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        "Content-Type: application/http;msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), ""), block)
    (pages.join(held, ["digest", "bytes"], "left").select(record.alias("value"))
     .write.text(folder, compression="gzip", lineSep=_END.decode()))


def _inflate(file: NativeFile) -> Iterator[bytes]:
    """The inflated content of a gzip file of one or more members, piece by piece."""
    stream = zlib.decompressobj(31)
    while piece := file.read(_STEP):
        while piece:
            out = stream.decompress(piece, 4 * _STEP)
            if out:
                yield out
            piece = stream.unconsumed_tail
            if stream.eof:
                piece, stream = stream.unused_data, zlib.decompressobj(31)


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line has the name ''."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return {"": first} | {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _records(file: NativeFile) -> Iterator[tuple[str, bytes]]:
    """Each record's id and bytes, from its first line to the empty lines that end it."""
    held, need = bytearray(), 0
    for piece in _inflate(file):
        held += piece
        while len(held) >= need:
            head = held.find(_END)
            if head < 0:
                break
            fields = parse_headers(bytes(held[:head]))
            need = head + 2 * len(_END) + int(fields["content-length"])
            if len(held) < need:
                break
            yield fields.get("warc-record-id", ""), bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


def normalise(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Rewrite all ``*.gz`` archives below one folder into another, a gzip member for each record.

    An archive keeps its name and its place below the folder.  Beside ``NAME``
    stands its index ``NAME.idx``, one JSON line for each record.  Returns the
    same rows: ``archive`` (path), ``offset`` and ``length`` of the member, and
    ``record_id``.  Files are read and written as streams, whatever their size.
    """
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(archives)
    top = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(top).toUri().getPath()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, path = open_folder(folder)
        for source in (x for batch in batches for x in batch.column("path").to_pylist()):
            archive = f"{path}/{source[source.index(top) + len(top):].strip('/')}"
            target.create_dir(archive.rpartition("/")[0], recursive=True)
            store, whole = open_folder(quote(source, safe="/:@"))
            rows, at = [], 0
            with store.open_input_stream(whole, compression=None) as file, complete_file(target, archive) as out:
                for record_id, record in _records(file):
                    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                    member = pack.compress(record) + pack.flush()
                    out.write(member)
                    rows.append({"archive": archive, "offset": at, "length": len(member), "record_id": record_id})
                    at += len(member)
            with complete_file(target, f"{archive}.idx") as out:
                out.write("".join(json.dumps(x) + "\n" for x in rows).encode())
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").option("recursiveFileLookup", "true")
             .load(archives))
    return frames.settle(files.select("path").mapInArrow(run, _INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names from the archives in ``folder``, each alone by its offset.

    Returns ``record_id``, ``headers`` (lower-case names), ``http_headers`` and
    ``payload``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        kinds = pa.schema([("record_id", pa.string()), ("headers", pa.map_(pa.string(), pa.string())),
                           ("http_headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
        opened, file = None, None
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                if row["archive"] != opened:
                    opened, file = row["archive"], store.open_input_file(row["archive"])
                file.seek(row["offset"])
                record = zlib.decompress(file.read(row["length"]), 31)
                head, _, rest = record.partition(_END)
                http, _, payload = rest[:-len(_END)].partition(_END)
                rows.append({"record_id": row["record_id"], "headers": list(parse_headers(head).items()),
                             "http_headers": list(parse_headers(http).items()), "payload": payload})
                size += len(payload)
                if size > 8 * _STEP:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    return index.mapInArrow(run, "record_id string, headers map<string,string>, "
                                 "http_headers map<string,string>, payload binary")


def _page_number(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and tell from them what was stored for each page."""
    pages = frames.read_table(spark, tables_dir, "pages")
    whole, folder = scratch_dir(spark, "archives"), scratch_dir(spark, "members")
    write_archives(pages, whole)
    records = read_records(normalise(spark, whole, folder), folder)
    kind, payload = F.col("headers")["warc-type"], F.col("payload")
    revisit = kind == "revisit"
    return records.select(
        _page_number(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("http_headers")["content-length"].cast("long"))
        .otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1))
        .otherwise(F.sha1(payload)).alias("payload_digest"),
        kind.alias("record_type"), _page_number(F.col("headers")["warc-refers-to"]).alias("refers_to"))
