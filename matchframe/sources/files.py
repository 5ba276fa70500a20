"""Directory listing and marker file helpers for any file system that Spark writes to."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def require_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if overwriting the output folder would delete the input."""
    input_uri, output_uri = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in (
            _resolve_hadoop_path(spark, input_path),
            _resolve_hadoop_path(spark, output_path),
        )
    )
    if input_uri.startswith(output_uri):
        raise ValueError(
            f"The output folder {output_path} would replace the input {input_path}"
        )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith(".")
    )


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file that Spark listed for a scan. The paths never leave the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("file_path")


def read_marker(spark: SparkSession, folder: str, name: str) -> str:
    """Read the contents of a file written by :func:`write_marker`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Create a marker file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, f"{folder}/{name}")[1]):
        raise OSError(
            f"Could not create {folder}/{name}; is another run writing there?"
        )


class OwnedFolder:
    """A new, randomly named path under ``parent``. It is private to its creator, which can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)
