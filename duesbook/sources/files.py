"""Marker file and listing helpers that use the same Hadoop FileSystem client as Spark's readers and writers."""

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI for the Arrow file systems that Python tasks use for writing."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", qualify_path(spark, path)
    ).groups("")
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(uri_path)}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return file sizes keyed by qualified path for everything matching ``pattern``, recursing into folders."""
    fs, hadoop_path = _resolve(spark, pattern)
    sizes = {}
    pending = list(fs.globStatus(hadoop_path) or [])
    while pending:
        if (status := pending.pop()).isDirectory():
            pending.extend(fs.listStatus(status.getPath()))
        else:
            sizes[status.getPath().toString()] = status.getLen()
    return sizes


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size and modification time."""
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def list_folder_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return the numbers of the ``<parent>/<prefix><number>`` folders in ascending order."""
    fs, hadoop_path = _resolve(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single string to avoid a Py4J call per folder.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\n")
    )
    return sorted(
        map(int, re.findall(f"/{re.escape(prefix)}([0-9]+)$", listing, re.MULTILINE))
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    args = (
        *_resolve(spark, source),
        *_resolve(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    _java_class(spark, "org.apache.hadoop.fs.FileUtil").copy(*args)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A new, randomly named folder under ``parent``, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self._fs, self._folder = _resolve(
            spark, f"{parent}/duesbook-{uuid.uuid4().hex}"
        )
        self.path = self._folder.toString()
        if self._fs.exists(self._folder) or not self._fs.mkdirs(self._folder):
            raise OSError(f"can't make the new folder {self.path}")
        self._fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._fs.delete(self._folder, True)
        self._fs.cancelDeleteOnExit(self._folder)


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
