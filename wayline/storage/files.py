"""Directory utilities that use the Hadoop FileSystem API to support HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(base_path: str, *parts: str) -> str:
    """Append ``parts`` to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Commit ``folder`` by writing the ``_SUCCESS`` marker that :func:`is_complete` checks."""
    file_system, marker_path = _get_filesystem_and_path(
        spark, join_path(folder, SUCCESS_MARKER)
    )
    file_system.createNewFile(marker_path)


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``ValueError`` if the output path equals, contains or is inside any input path."""

    def qualify_path(path: str) -> str:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    output_uri = qualify_path(output_path)
    for path in input_paths:
        input_uri = qualify_path(path)
        if input_uri.startswith(output_uri) or output_uri.startswith(input_uri):
            raise ValueError(
                f"the output folder {output_path} overlaps the input {path}"
            )


class OwnedFolder:
    """A directory created by the current run. The library only removes directories it owns."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Recursively delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
