"""Hadoop file system helpers and storage for intermediate results that survives executor loss."""

import re
import tempfile
import uuid
from contextlib import closing
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortlens.errors import MissingInputError

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def join(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` with the input's name and path if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} is missing: nothing at {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file, such as a marker or metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _create_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = join(parent, f"{purpose}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which
    lasts until the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        folder = _create_folder(
            spark, Path(tempfile.gettempdir()).as_uri(), "cohortlens"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted on application exit."""
    return _create_folder(spark, get_shared_folder(spark), purpose)


def write_parquet(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the Parquet table at the path and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Materialize a large result as Parquet so that consumers can reuse it with column pruning."""
    return write_parquet(
        df, join(scratch_folder(df.sparkSession, "table"), "rows"), **options
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its exact partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
