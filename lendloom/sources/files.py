"""File access through the Hadoop FileSystem API, supporting any location Spark can read (HDFS, S3, GCS, local)."""

import tempfile
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system, used for listings and small marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including scheme and host, as required by the catalog."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._resolve(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        subdir = self._resolve(name)
        if not self._fs.exists(subdir):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(subdir)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        target_path = self._resolve(name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named directory under the shared checkpoint directory, deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark).rstrip('/')}/lendloom-{uuid.uuid4().hex}"
        )
        self._made = self._hadoop_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory for intermediate results, which all executors can access."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary directory that is deleted at application exit, and return its path."""
    return TemporaryFolder(spark).path
