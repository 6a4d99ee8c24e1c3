"""Hadoop FileSystem helpers for directory listings and marker files on any path Spark can read."""

import json
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str, create: bool = False) -> str:
    """Return a directory's fully qualified path, with scheme. Create it if ``create`` is set."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if create:
        fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's immediate child paths, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def file_sizes(spark: SparkSession, uris: list[str]) -> list[int]:
    """Return each file's size in bytes, given URIs as returned by ``DataFrame.inputFiles``."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    hadoop_paths = (path_cls(uri_cls(uri)) for uri in uris)
    return [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for path in hadoop_paths
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directory if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, value) -> None:
    """Create a small JSON file via a temporary file and rename, so it never appears incomplete."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str):
    """Read and parse a JSON file written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named directory. Only directories created this way are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
