"""File system operations missing from the DataFrame API, for any storage that Spark can access."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that other libraries resolve it the same way as Spark."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.createNewFile(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder that is deleted by ``discard`` or when the application exits.

    These folders are the only thing that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
        self._filesystem, self._resolved = _resolve_path(spark, self.path)
        if self._filesystem.exists(self._resolved) or not self._filesystem.mkdirs(
            self._resolved
        ):
            raise FileExistsError(f"cannot make a new folder at {self.path}")
        self._filesystem.deleteOnExit(self._resolved)

    def discard(self) -> None:
        self._filesystem.cancelDeleteOnExit(self._resolved)
        self._filesystem.delete(self._resolved, True)
