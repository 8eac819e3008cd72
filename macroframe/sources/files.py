"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can write to."""

import uuid

from pyspark.sql import SparkSession

LONG_ROWS_PER_GROUP = 256


def row_group_options(long_rows: bool) -> dict[str, int]:
    """Return Parquet write options that cap the row group size if ``long_rows`` is set.

    Spark decodes batches of thousands of rows regardless of row size, but a batch never spans row groups.
    Small row groups therefore bound memory usage when reading large rows.
    """
    return {"parquet.block.row.count.limit": LONG_ROWS_PER_GROUP} if long_rows else {}


class Folder:
    """A folder on shared storage. Entry names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._storage = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def has(self, name: str) -> bool:
        return self._storage.exists(self._locate(name))

    def names(self, prefix: str, subfolder: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder does not exist."""
        if not self.has(subfolder):
            return []
        entries = (
            status.getPath().getName()
            for status in self._storage.listStatus(self._locate(subfolder))
        )
        return sorted(name for name in entries if name.startswith(prefix))

    def make(self, name: str) -> None:
        self._storage.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._storage.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        self._storage.mkdirs(self._locate(new_name).getParent())
        if not self._storage.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        self._storage.delete(self._locate(name), True)
