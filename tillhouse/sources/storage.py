"""Driver-side access to directories and small files, using Spark's Hadoop FileSystem client and credentials."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DRAFTS_FOLDER = "_drafts"
READY_FOLDER = "_ready"
SUPERSEDED_FOLDER = "_superseded"


class Folder:
    """A directory on any filesystem that Spark can write to. ``path`` is fully qualified, including the scheme."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._storage = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path = self._storage.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._storage.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of the immediate children of ``subdir``, or an empty list if it does not exist."""
        hadoop_path = self._at(subdir)
        if not self._storage.exists(hadoop_path):
            return []
        # Concatenate the paths in the JVM to fetch the whole listing in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._storage.listStatus(hadoop_path)
        )
        joined = (
            getattr(self._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def create_folder(self, name: str) -> None:
        self._storage.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        self._storage.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._storage.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Could not rename {self.path}/{name} to {new_name}")

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new file under a hidden temporary name, then rename it so that readers never see a partial write."""
        target = self._at(name)
        temp_path = self._path_of(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._storage.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._storage.rename(temp_path, target):
            raise OSError(f"Could not create {self.path}/{name}")


class TemporaryFolder(Folder):
    """A unique temporary directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create_folder("")
        self._storage.deleteOnExit(self._at(""))

    def discard(self, name: str) -> None:
        self._storage.delete(self._at(name), True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` as Spark would, so that Spark and executor-side code resolve the same location."""
    return Folder(spark, path).path


def finish_replacements(
    spark: SparkSession, parent: str, dataset_name: str | None = None
) -> None:
    """Commit fully written dataset replacements in ``parent``, including any left pending by an interrupted job."""
    directory = Folder(spark, parent)
    for name in directory.names(READY_FOLDER):
        if dataset_name in (None, name):
            if directory.exists(name):
                directory.rename(name, f"{SUPERSEDED_FOLDER}/{name}-{uuid.uuid4().hex}")
            directory.rename(f"{READY_FOLDER}/{name}", name)


def replace_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` as a plain Parquet dataset. ``df`` may be derived from the existing data.

    The new files are fully written before being renamed into place, so a failed job leaves the previous version
    intact. Once replaced, that version is retained in the sibling ``_superseded`` directory.
    """
    parent, _, name = qualify_path(df.sparkSession, path).rpartition("/")
    temp_path = f"{DRAFTS_FOLDER}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(f"{parent}/{temp_path}", partitionBy=list(partition_by) or None)
    finish_replacements(df.sparkSession, parent, name)
    Folder(df.sparkSession, parent).rename(temp_path, f"{READY_FOLDER}/{name}")
    finish_replacements(df.sparkSession, parent, name)
