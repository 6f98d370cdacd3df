"""File-system helpers over Hadoop's FileSystem API.

Everything here works on any Hadoop-compatible store (local disk, HDFS,
object stores) because it goes through the JVM's FileSystem of the path.
Only metadata passes through the driver: listings, renames and tiny marker
files; data is always read and written by Spark tasks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    """One directory entry: full path, name, size in bytes, modification time (ms), folder flag."""

    path: str
    name: str
    length: int
    modified: int
    is_dir: bool


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, e.g. ``file:/x`` for a local ``/x``."""
    p = _path(spark, path)
    return str(_fs(spark, path).makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when the path is an existing folder."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents (no error when it exists)."""
    _fs(spark, path).mkdirs(_path(spark, path))


def _info(status) -> FileInfo:
    p = status.getPath()
    return FileInfo(str(p.toString()), str(p.getName()), int(status.getLen()),
                    int(status.getModificationTime()), bool(status.isDirectory()))


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Entries directly under ``path``; empty when it does not exist."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted((_info(s) for s in fs.listStatus(p)), key=lambda f: f.name)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename on stores that support it; raises when it fails."""
    fs = _fs(spark, src)
    parent = _path(spark, dst).getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file byte for byte (through the calling process; for single small files)."""
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    ok = jvm.org.apache.hadoop.fs.FileUtil.copy(_fs(spark, src), _path(spark, src), _fs(spark, dst),
                                              _path(spark, dst), False, True, conf)
    if not ok:
        raise OSError(f"could not copy {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the current run."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers and logs), replacing an earlier one."""
    fs = _fs(spark, path)
    out = fs.create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = _jvm(spark)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def read_head(spark: SparkSession, path: str, limit: int = 65536) -> bytes:
    """The first ``limit`` bytes of a file (fewer when it is shorter)."""
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def new_token() -> str:
    """A unique, time-ordered name for one write attempt."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:10]}"


def join(*parts: str) -> str:
    """Join path parts with single slashes (works for URIs too)."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out += "/" + part.strip("/")
    return out
