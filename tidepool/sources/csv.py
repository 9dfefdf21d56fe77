"""Headered CSV: exact round trips, declared schemas, and folders whose files
have different headers.

Spark's CSV reader takes the header of one file and applies it to every file
by position, and with a declared schema it ignores header names entirely. A
folder of exports with differing headers (different column orders, missing
columns, a saved row-index column) is therefore read one header group at a
time: the first line of every file is read in parallel, files are grouped by
header, each group is scanned with a schema in its own column order, and the
groups are stacked by column name.
"""

from __future__ import annotations

import hashlib
import http.client
import shutil
import urllib.request
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources import store

# Read and write options for an exact round trip: doubled quotes inside
# quoted fields, spaces kept, fields may hold line breaks. Null is an empty
# unquoted field and the empty string a quoted "", so the reader's null token
# is set to a character that never appears alone in a field.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\u0001",
    "mode": "FAILFAST",
}
# Header names that mark a saved row-index column rather than data.
INDEX_NAMES = ("", "Unnamed: 0", "_c0", "index")


def write_csv(df: DataFrame, table: str) -> str:
    """Write ``df`` as a new version folder of headered CSV files under
    ``table`` (no row-index column) and return the version path; readers of
    the table only see the version once it is complete."""
    return store.write_version(df, table, fmt="csv", options=WRITE_OPTIONS)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType, line_breaks: bool = True
) -> DataFrame:
    """Read headered CSV with a declared schema (no inference), by position.

    Without ``line_breaks`` inside fields, Spark cuts large files into pieces
    that are read at the same time; with them, each file is one task."""
    reader = spark.read.schema(schema).options(**READ_OPTIONS)
    return reader.option("multiLine", line_breaks).csv(path)


def read_csv_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read the newest complete version written by :func:`write_csv`."""
    path = store.latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version of {table}")
    return read_csv(spark, path, schema)


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read the header line of every file path in the batch."""
    import pyarrow.fs as pafs

    for pdf in batches:
        headers = []
        for path in pdf["path"]:
            fs, inner = pafs.FileSystem.from_uri(path)
            with fs.open_input_stream(inner) as stream:
                buf = b""
                while b"\n" not in buf:
                    chunk = stream.read(4096)
                    if not chunk:
                        break
                    buf += chunk
            headers.append(buf.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8"))
        yield pd.DataFrame({"path": pdf["path"], "header": headers})


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(path, header line) of every data file of a folder, read in parallel."""
    files = store.list_files(spark, folder)
    paths = spark.createDataFrame([(f,) for f in files], "path string")
    slices = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    return paths.repartition(slices).mapInPandas(_first_lines, "path string, header string")


def split_header(line: str) -> list[str]:
    """Column names of a CSV header line (quoted names allowed)."""
    import csv as pycsv

    return next(pycsv.reader([line], quotechar='"', doublequote=True))


def read_csv_by_header(
    spark: SparkSession, folder: str, schema: T.StructType, line_breaks: bool = True
) -> DataFrame:
    """Stack the headered CSV files of ``folder``, matching columns by name.

    Every file's header decides which declared columns it holds and in which
    order; declared columns a file lacks are null, and a leading unnamed
    row-index column is dropped. Types come from ``schema`` (no inference).
    Only the distinct header lines, one per file layout, reach the driver.
    """
    groups = file_headers(spark, folder).groupBy("header").agg(F.collect_list("path").alias("paths"))
    wanted = {f.name: f for f in schema.fields}
    parts = []
    for row in groups.collect():
        names = split_header(row["header"])
        fields = []
        for pos, name in enumerate(names):
            if name in wanted:
                fields.append(T.StructField(name, wanted[name].dataType, True))
            elif pos == 0 and name in INDEX_NAMES:
                fields.append(T.StructField("_index", T.StringType(), True))
            else:
                raise ValueError(f"unexpected column {name!r} in {row['paths'][0]}")
        part = read_csv(spark, list(row["paths"]), T.StructType(fields), line_breaks)
        parts.append(
            part.select(
                *[
                    (F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ]
            )
        )
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _copy_url(url: str, folder: str, timeout: float) -> None:
    """Copy a file into ``folder``, under a name made from its URL."""
    import pyarrow.fs as pafs

    files, root = pafs.FileSystem.from_uri(folder)
    name = hashlib.sha1(url.encode()).hexdigest()
    # A task that is run again never leaves half a file under the final name.
    part = f"{root}/.{name}-{uuid.uuid4().hex}"
    with urllib.request.urlopen(url, timeout=timeout) as source, files.open_output_stream(part) as target:
        shutil.copyfileobj(source, target, 1 << 20)
    files.move(part, f"{root}/{name}.csv")


def land_urls(spark: SparkSession, urls: Sequence[str], table: str, timeout: float = 30.0, connections: int = 16) -> str:
    """Save a copy of every file as a new version of ``table``; return its path.

    The executors fetch the files, at most ``connections`` at a time, and a URL
    that is listed twice is fetched once. If any can't be read, the version
    stays incomplete and an error names the URL."""
    folder = f"{table.rstrip('/')}/{store.new_version_name()}"
    store.make_folder(spark, folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            failed = []
            for url in batch["url"]:
                try:
                    _copy_url(url, folder, timeout)
                except (OSError, ValueError, http.client.HTTPException) as error:
                    failed.append(f"{url}: {error}")
            yield pd.DataFrame({"failed": failed}, dtype=object)

    wanted = spark.createDataFrame([(url,) for url in dict.fromkeys(urls)], "url string")
    failed = wanted.repartition(connections).mapInPandas(run, "failed string")
    count, first = failed.agg(F.count("failed"), F.min("failed")).first()
    if count:
        others = f" ({count - 1} more URLs failed)" if count > 1 else ""
        raise OSError(f"cannot read {first}{others}")
    store.write_marker(spark, f"{folder}/{store.MARKER}")
    return folder
