"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class OwnFolder:
    """A managed directory with a unique, random name. All deletions go through this class."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def publish(self, path: str) -> None:
        """Rename the completed directory to its final path, which must not already exist."""
        publish(self._spark, self.path, path)
        self.path = path

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} exists already")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path's fully qualified URI, so it resolves to the same location outside Spark."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Atomically rename staged output to its final path, so readers never see partial output."""
    require_paths_absent(spark, path)
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(_resolve(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, which must not already exist."""
    staging_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    publish(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
