"""File operations needed for publishing, on any file system that Spark is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Names are relative to it. An instance deletes only paths it has claimed."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._claimed = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI. A path without a scheme resolves against Spark's default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def names_in(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def ends_with(self, name: str, suffix: bytes) -> bool:
        """Check whether a file ends with ``suffix``, reading only the trailing bytes."""
        stream = self._files.open(self._at(name))
        try:
            stream.seek(max(0, self.size_of(name) - len(suffix)))
            return bytes(stream.readAllBytes()) == suffix
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, name: str) -> str:
        """Take ownership of a subdirectory that does not exist yet, and return its path for the caller to create."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._claimed.add(name)
        return f"{self.path}/{name}"

    def remove_if_own(self, name: str) -> None:
        """Delete a subdirectory only if this instance owns it through ``claim``."""
        if name in self._claimed:
            self._files.delete(self._at(name), True)
            self._claimed.remove(name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")
