"""Hadoop FileSystem helpers and scratch directories shared by all executors."""

import tempfile
import uuid
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = f"{_get_checkpoint_dir(spark)}/tillworks-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def resolve_output_dir(
    spark: SparkSession, data_dir: str | None, output_dir: str | None
) -> str:
    """Return ``output_dir``, which must differ from ``data_dir``, or a new scratch directory if it is None."""
    if output_dir is None:
        return create_scratch_dir(spark, "output")
    if data_dir and _qualify_path(spark, output_dir) == _qualify_path(spark, data_dir):
        raise ValueError(
            f"The output folder must differ from the input folder {data_dir}."
        )
    return output_dir


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether any input file of ``df`` is under ``path``."""
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
    if not fs.exists(hadoop_path):
        return False
    prefix = _strip_scheme(fs.makeQualified(hadoop_path).toUri().toString()) + "/"
    return any(f"{_strip_scheme(file)}/".startswith(prefix) for file in df.inputFiles())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a ``_SUCCESS`` marker. Partial output from an interrupted write does not count."""
    fs, success_marker = _get_fs_and_path(spark, f"{path}/_SUCCESS")
    return fs.exists(success_marker)


def list_subdirs(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories, or an empty list if ``parent_dir`` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, parent_dir)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def can_move(spark: SparkSession, source: str, target: str) -> bool:
    """Return whether ``target`` is on the same file system as ``source`` and does not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    return fs.getUri().equals(
        _get_fs_and_path(spark, source)[0].getUri()
    ) and not fs.exists(target_path)


def try_move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a directory written by this run and return whether it succeeded. Never overwrites ``target``."""
    if not can_move(spark, source, target):
        return False
    fs, target_path = _get_fs_and_path(spark, _qualify_path(spark, target))
    fs.mkdirs(target_path.getParent())
    try:
        return fs.rename(_get_fs_and_path(spark, source)[1], target_path)
    except Py4JJavaError:
        # A rename across mount points or encryption zones fails before any data is moved.
        if fs.exists(target_path):
            raise
        return False


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``, recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of a table's data files without opening them.

    The ``version`` column is a metadata hash that changes when a file is moved or rewritten.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    version = xxhash64("path", "length", "modificationTime")
    return files_df.select(
        col("_metadata.file_path").alias("path"), "length", version.alias("version")
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def _strip_scheme(uri: str) -> str:
    parts = urlsplit(uri)
    return unquote(parts.netloc + parts.path)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
