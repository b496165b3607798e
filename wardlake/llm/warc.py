"""Write pages to WARC archives, normalise archives for random access, and read their records.

A WARC file compressed as a single gzip stream is not splittable. Normalising writes one gzip member
per record and a sidecar offset index per archive. The output is still valid gzip, and the index
lets tasks read a file in parallel or fetch individual records.

Tasks open files through Arrow, so folders must be on a filesystem that Arrow supports and all
executors can access.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.llm import warc_files
from wardlake.llm.batches import map_row_stream
from wardlake.llm.documents import broadcast_if_small, text_or_empty
from wardlake.operators.projection import alias_columns
from wardlake.sources.folder import Folder, resolve_arrow_location
from wardlake.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
PAGE_ID_FIELD = "Wardlake-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_NORMALISING_TASKS = 100_000


def write_archives(
    pages: DataFrame, folder: Folder, clock: Clock, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write pages (page_id, url, html) as whole-file gzip archives and return each file's `path`.

    Identical payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the smallest
    id becomes a response record and the rest become revisit records that refer to it. Rows tied on
    that id are all responses, and null ids sort last. Null html is written as empty, a null url as
    `about:blank`, and whitespace in a url is percent-encoded. Empty input writes no files.
    """
    folder.create()
    uri = folder.uri

    def write_partition(records: Iterator[tuple[bytes]]) -> Iterator[tuple[str]]:
        for file_index, first_record in enumerate(records):
            path = (
                f"{uri}/pages-{TaskContext.get().partitionId():05}-{file_index}.warc.gz"
            )
            bytes_written = 0
            with (
                warc_files.published(path) as stream,
                gzip.GzipFile(
                    "", "wb", compresslevel=1, fileobj=stream, mtime=0
                ) as archive,
            ):
                for (record,) in chain([first_record], records):
                    if (
                        bytes_written := bytes_written + archive.write(record)
                    ) >= archive_bytes:
                        break
            yield (path,)

    return materialize(
        map_row_stream(
            _build_warc_records(pages, clock), write_partition, "path string"
        )
    )


def _build_warc_records(pages: DataFrame, clock: Clock) -> DataFrame:
    payload = text_or_empty("html")
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload,
        F.sha2(payload, 256).alias("digest"),
    )
    dedup_candidates = pages.filter(F.octet_length("html") >= MIN_REVISIT_BYTES)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        *alias_columns(original=F.min("page_id"), copies=F.count("*"))
    )
    duplicate_digests = materialize(digest_groups.filter(F.col("copies") > 1))
    pages = pages.join(
        broadcast_if_small(duplicate_digests, duplicate_digests.count()),
        "digest",
        "left",
    )

    is_revisit = F.isnotnull("original") & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        F.octet_length("html"),
    )
    block = F.concat(http_header, F.when(is_revisit, "").otherwise(F.col("html")))
    url = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(clock.now.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    # A null field value produces a null line, which concat_ws skips.
    header_lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    record = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), block, F.lit("\r\n")
    )
    return pages.select(record.cast("binary").alias("record"))


def _record_id(page_id_col: str) -> Column:
    """Derive a deterministic UUID from page id and digest so revisits can reference a response."""
    hex_digest = F.md5(F.concat_ws(" ", page_id_col, "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def list_archives(folder: Folder) -> DataFrame:
    """Return the `path` of each WARC file in a folder."""
    files = folder.spark.read.load(
        folder.path, "binaryFile", pathGlobFilter="*.warc{,.gz}"
    )
    return files.select("path")


def normalise_archives(
    archives: DataFrame, target: Folder, level: int = 6
) -> DataFrame:
    """Rewrite and index each archive (path) into `target`; return (source, archive, records).

    Each task streams one file at a time in constant memory. Output names are derived from the
    source path, so retries and reruns are idempotent. A corrupt archive fails the job with an error
    that names the file.
    """
    target.create()
    uri = target.uri

    def normalise_partition(paths: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (source,) in paths:
            stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
            archive = (
                f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
            )
            try:
                yield source, archive, warc_files.normalise_file(
                    source, f"{uri}/{archive}", level
                )
            except warc_files.CORRUPTION_ERRORS as error:
                raise ValueError(f"{source} is damaged: {error}") from error

    paths = materialize(archives.select("path").dropna().distinct())
    num_partitions = min(max(1, paths.count()), _MAX_NORMALISING_TASKS)
    schema = "source string, archive string, records long"
    return materialize(
        map_row_stream(paths.repartition(num_partitions), normalise_partition, schema)
    )


def read_index(folder: Folder) -> DataFrame:
    """Read the indexes of a folder's normalised archives, with one row per record."""
    pattern = f"*{warc_files.INDEX_SUFFIX}"
    return folder.spark.read.json(
        folder.path, warc_files.INDEX_SCHEMA, pathGlobFilter=pattern
    )


def read_records(folder: Folder, index: DataFrame | None = None) -> DataFrame:
    """Read `fields` and `payload` for all records, or those in a filtered `read_index` result."""
    uri = folder.uri

    def read_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
        for archive, members in groupby(entries, itemgetter(0)):
            filesystem, path = resolve_arrow_location(f"{uri}/{archive}")
            with filesystem.open_input_file(path) as file:
                for _, offset, length in members:
                    yield warc_files.parse_gzip_member(file.read_at(length, offset))

    entries = (read_index(folder) if index is None else index).select(
        "archive", "offset", "length"
    )
    return map_row_stream(
        entries, read_partition, "fields map<string, string>, payload binary"
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and refers_to per page record.

    Size and digest are computed from the stored payload. Revisits inherit them from the response
    they refer to.
    """
    fields = F.col("fields")
    record_metadata = materialize(
        records.select(
            *alias_columns(
                page_id=fields[PAGE_ID_FIELD.lower()].cast("long"),
                payload_bytes=F.length("payload").cast("long"),
                payload_digest=F.sha2("payload", 256),
                record_type=fields["warc-type"],
                response_id=F.coalesce(
                    fields["warc-refers-to"], fields["warc-record-id"]
                ),
            )
        )
    )
    responses = record_metadata.filter(F.col("record_type") == "response")
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = record_metadata.filter(F.col("record_type") == "revisit")
    revisits = revisits.drop("payload_bytes", "payload_digest").join(
        materialize(originals.distinct()), "response_id", "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")
