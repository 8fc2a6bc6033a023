"""File and directory utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, using the default file system's scheme and host if it has none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def stream_files(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read a Parquet file, or a directory including files added later, as a streaming DataFrame."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source rejects a single file path, so use a glob that matches only that file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    # The default maxFileAge skips files over a week older than the newest one, such as restored files.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **options)
        .parquet(path)
    )


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has an entry that Spark would read, i.e. one not prefixed with ``_`` or ``.``."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/[^_.]*")
    return len(fs.globStatus(pattern) or ()) > 0


def one_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return one path per distinct schema among the given Parquet files, reading only their footers."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_cls = getattr(jvm, "java.net.URI")
    read_footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter

    def get_schema_and_path(uri: str) -> tuple[str, str]:
        hadoop_path = path_cls(uri_cls(uri))
        return (
            read_footer(hadoop_conf, hadoop_path)
            .getFileMetaData()
            .getSchema()
            .toString(),
            hadoop_path.toString(),
        )

    with ThreadPoolExecutor(min(len(uris) // 64 + 1, 32)) as pool:
        return list(dict(pool.map(get_schema_and_path, uris)).values())


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class ManagedFolder:
    """A directory created and owned by this process, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._java = spark._jvm
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def hand_over(self, subdir: str, target: str) -> None:
        """Move ``subdir`` to ``target``, which must be on the same file system and must not exist."""
        path_cls = getattr(self._java, "org.apache.hadoop.fs.Path")
        destination = path_cls(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(path_cls(self._location, subdir), destination):
            raise OSError(f"{self.path}/{subdir} could not be renamed to {target}.")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application's process exits."""
        self._system.deleteOnExit(self._location)
