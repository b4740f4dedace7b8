"""Small file-system steps on Hadoop paths (any URI Spark can open)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one visible file."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in a folder."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def partitions(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Partition folders ``depth`` levels below a written folder, relative to it.

    Without levels the folder itself counts, as the empty name.
    """
    if not depth:
        return [""]
    fs, p, jvm = _fs(spark, path)
    base = fs.makeQualified(p).toString()
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(p, "/".join(["*=*"] * depth)))
    return [s.getPath().toString().removeprefix(base).lstrip("/") for s in found]


def rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file unless the target exists."""
    fs, p, jvm = _fs(spark, source)
    to = jvm.org.apache.hadoop.fs.Path(target)
    return not fs.exists(to) and bool(fs.rename(p, to))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing its earlier content."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
