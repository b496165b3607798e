"""Readers for the landing zone, where upstream systems deliver bundle files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.projection import union_all
from wardlake.sources.folder import Folder, resolve_arrow_location
from wardlake.sources.literal import create_literal_df
from wardlake.sources.streams import stream_files

BUNDLE_SUFFIX = ".json"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_SCHEMA = "name string, modified_at timestamp, length bigint"
_COLUMNS = ("file_path", "modified_at", "content")


def read_landing(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per file under `source`, with `file_path`, `modified_at` and full `content`.

    Files are read on executors, and only if `content` is used. Filters on `file_path` are pushed
    down to the file listing, so excluded files are never opened. Files over Spark's size limit
    have null content. Spark skips empty files, as well as hidden files in subdirectories.
    """
    files_df = spark.read.load(
        source, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
    )
    return union_all(
        [
            _relative_to(files_df, Folder(spark, source)),
            read_hidden_files(spark, source),
        ]
    )


def stream_landing(spark: SparkSession, source: str) -> DataFrame:
    """Stream each `.json` file once, regardless of age, with the same schema as `read_landing`.

    Spark's streaming file source skips the files returned by `read_hidden_files`.
    """
    pattern = f"*{BUNDLE_SUFFIX}"
    files_df = stream_files(
        spark, source, _FILE_SCHEMA, "binaryFile", pathGlobFilter=pattern
    )
    return _relative_to(files_df, Folder(spark, source))


def read_hidden_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the top-level files in `source` whose names start with a dot or an underscore.

    Spark's readers ignore these files, so executors open them through Arrow.
    """
    folder = Folder(spark, source)
    uri = folder.uri
    listing = folder.files_matching("[._]*")

    def read_contents(name_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, path = resolve_arrow_location(uri)

        def read_file(name: str) -> bytes:
            with fs.open_input_file(f"{path}/{name}") as file:
                return file.read()

        for batch in name_batches:
            yield pa.array(
                [name and read_file(name) for name in batch.to_pylist()], pa.binary()
            )

    files_df = create_literal_df(spark, listing, _LISTING_SCHEMA)
    content = F.lit(None)
    if listing:
        files_df = files_df.repartition(len(listing))
        content = F.arrow_udf(read_contents, "binary")(
            F.when(_is_readable(spark), F.col("name"))
        )
    return files_df.select("name", "modified_at", content.cast("string")).toDF(
        *_COLUMNS
    )


def _is_readable(spark: SparkSession) -> Column:
    return F.col("length") <= int(
        spark.conf.get("spark.sql.sources.binaryFile.maxLength")
    )


def _relative_to(files_df: DataFrame, source: Folder) -> DataFrame:
    # Unlike `path`, the metadata column is available from the file listing. It is percent-encoded.
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    metadata_cols = (
        F.substr(decoded_path, F.lit(len(source.uri) + 2)),
        "modificationTime",
    )
    is_readable = _is_readable(source.spark)
    readable_df = files_df.filter(is_readable).select(
        *metadata_cols, F.col("content").cast("string")
    )
    return readable_df.union(
        files_df.filter(~is_readable).select(*metadata_cols, F.lit(None))
    ).toDF(*_COLUMNS)
