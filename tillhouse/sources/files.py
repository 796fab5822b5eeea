"""File utilities for any storage Spark can access: HDFS, object stores or local disk."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto the path or URI ``folder``."""
    return posixpath.join(folder, *names)


class Folder:
    """A folder on the session's Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, *names: str):
        return self._hadoop_path(join(self.path, *names))

    def uri(self) -> str:
        """Return the folder's fully qualified, session-independent URI."""
        return self._fs.makeQualified(self._at()).toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._at())

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._at()):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at())
        )

    def hidden_paths(self) -> list[str]:
        """List paths at or below this path or glob whose names start with a dot or underscore."""
        statuses, pattern = list(self._fs.globStatus(self._at()) or []), self.path
        while self._fs.globStatus(self._hadoop_path(join(pattern, "*"))):
            statuses += self._fs.globStatus(self._hadoop_path(join(pattern, "[._]*")))
            pattern = join(pattern, "*")
        paths = (status.getPath().toString() for status in statuses)
        return [
            path for path in paths if posixpath.basename(path).startswith((".", "_"))
        ]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``write_new``."""
        self.write_new(name, text.encode("utf-8"))

    def write_new(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{join(self.path, name)} was written by another job")

    def last_number(self) -> int:
        """Return the highest numeric entry name, or 0 if there is none."""
        return max((int(name) for name in self.names() if name.isdigit()), default=0)

    def write_next_text(self, text: str) -> int:
        """Write a small file named with the next sequence number and return that number."""
        self.write_new_text(str(number := self.last_number() + 1), text)
        return number


class ManagedFolder(Folder):
    """A new, uniquely named folder under ``parent``. The library deletes only these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, join(parent, self.name))

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._fs.delete(self._at(), True)
        self._fs.cancelDeleteOnExit(self._at())

    def hand_over(self, name: str, target: Folder, new_name: str) -> None:
        """Atomically move a file to ``new_name`` in ``target``, overwriting any existing file."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        source, destination = map(
            self._fs.makeQualified, (self._at(name), target._at(new_name))
        )
        file_context.rename(source, destination, rename_options)

    def remove_on_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application ends."""
        self.create()
        self._fs.deleteOnExit(self._at())
