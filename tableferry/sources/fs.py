"""Small file-system calls on staging roots, through Hadoop's FileSystem.

Staging roots are URIs (``file://``, ``s3a://``, ``hdfs://`` or a bare
path), so listing and marker files go through the same Hadoop ``FileSystem``
Spark itself uses for them, never through ``os``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStatus:
    path: str
    name: str
    is_dir: bool
    length: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[FileStatus]:
    """Direct children of ``path``; an absent folder lists as empty."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        p = st.getPath()
        out.append(FileStatus(p.toString(), p.getName(), bool(st.isDirectory()), int(st.getLen())))
    return sorted(out, key=lambda s: s.name)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; an existing file is an error, never replaced."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, jpath = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder; only for what the caller itself made."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
