"""Saved tables with completion markers, written so a stopped job never leaves
a half-written table behind.

A saved table is a folder of versions. Each run writes a new version folder
and Spark's output committer writes ``_SUCCESS`` into it only after every task
has committed. Readers take the newest version that has the marker, so a run
that stops mid-write leaves the previous version in place, and swapping in a
new version is a single step for readers. Folders are read and listed through
the Hadoop file system of the session, so the same code works on a local disk,
HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder holds a finished write."""
    return exists(spark, f"{path.rstrip('/')}/{MARKER}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()
    )


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Full paths of the data files under a folder; hidden files and folders
    (names starting with '.' or '_') are left out."""
    fs, hpath = _path(spark, path)
    root = fs.makeQualified(hpath).toString().rstrip("/")
    out = []
    it = fs.listFiles(hpath, recursive)
    while it.hasNext():
        full = it.next().getPath().toString()
        rel = full[len(root):].lstrip("/")
        if not any(part.startswith((".", "_")) for part in rel.split("/")):
            out.append(full)
    return sorted(out)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (used to order files for a stream)."""
    fs, hpath = _path(spark, path)
    fs.setTimes(hpath, int(millis), -1)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _path(spark, path)
    fs.mkdirs(hpath)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; used to record a committed step."""
    fs, hpath = _path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def new_version_name(tag: str = "") -> str:
    """Version folder names sort by creation time; ``tag`` records the input."""
    stamp = f"{time.time_ns():020d}"
    suffix = f"-{tag}" if tag else ""
    return f"v={stamp}-{uuid.uuid4().hex[:8]}{suffix}"


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete version of a saved table, or None."""
    for name in reversed(list_dirs(spark, table)):
        if name.startswith("v=") and is_complete(spark, f"{table}/{name}"):
            return f"{table}/{name}"
    return None


def write_version(
    df: DataFrame,
    table: str,
    fmt: str = "parquet",
    tag: str = "",
    partition_by: tuple[str, ...] = (),
    options: dict | None = None,
) -> str:
    """Write ``df`` as a new version of ``table`` and return its path.

    The version folder is new, so the write never removes anything; the
    committer's marker makes it visible to :func:`latest_version`.
    """
    path = f"{table.rstrip('/')}/{new_version_name(tag)}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, table: str, schema=None, fmt="parquet", options=None):
    """Read the newest complete version of a saved table."""
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version of {table}")
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def input_fingerprint(*frames: DataFrame) -> str:
    """Short digest of the files behind some DataFrames and their sizes.

    Two runs over unchanged input files get the same fingerprint, which lets
    a job reuse its saved result instead of writing an identical new version.
    """
    import hashlib

    spark = frames[0].sparkSession
    digest = hashlib.sha1()
    for frame in frames:
        for f in sorted(frame.inputFiles()):
            fs, hpath = _path(spark, f)
            st = fs.getFileStatus(hpath)
            digest.update(f"{f}|{st.getLen()}|{st.getModificationTime()};".encode())
    return digest.hexdigest()[:16]


def save_or_reuse(df: DataFrame, table: str, fingerprint: str, **kw) -> str:
    """Write ``df`` as a new version unless the newest complete version was
    made from the same input; return the path of the version to read."""
    return build_or_reuse(df.sparkSession, table, fingerprint, lambda: df, **kw)


def build_or_reuse(spark: SparkSession, table: str, fingerprint: str, build, **kw) -> str:
    """Like :func:`save_or_reuse`, but ``build()`` (which may run actions,
    such as the counts behind data-dependent schemas) is only called when no
    complete version of the same input exists."""
    current = latest_version(spark, table)
    if current is not None and current.endswith(f"-{fingerprint}"):
        return current
    return write_version(build(), table, tag=fingerprint, **kw)
