"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is an existing file rather than a directory or a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


class TemporaryDirectory:
    """A new, uniquely named directory under ``parent`` that is deleted on application exit.

    The library only ever deletes these directories and the data it wrote to them.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/reelkin-scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def new_subfolder(self) -> tuple[str, Callable[[], object]]:
        """Return a unique subdirectory path and a cleanup callback that deletes it."""
        name = uuid.uuid4().hex
        hadoop_path = self._location.suffix(f"/{name}")
        return f"{self.path}/{name}", partial(
            self._file_system.delete, hadoop_path, True
        )

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
