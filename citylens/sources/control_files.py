"""Small control files, such as manifests and locks, on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class ControlFolder:
    """A folder accessed with the session's Hadoop configuration, including its credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str):
        return self._path_class(self._root, name)

    def create(self) -> str:
        """Create the folder if needed and return its fully qualified URI."""
        self._fs.mkdirs(self._root)
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def _visible(self) -> dict:
        statuses = (
            self._fs.listStatus(self._root) if self._fs.exists(self._root) else []
        )
        entries = {status.getPath().getName(): status for status in statuses}
        return {
            name: status
            for name, status in entries.items()
            if not name.startswith((".", "_"))
        }

    def names(self) -> list[str]:
        """Return the names of non-hidden entries, or an empty list if the folder does not exist."""
        return list(self._visible())

    def exists(self, name: str) -> bool:
        """Return whether the named entry exists in the folder."""
        return self._fs.exists(self._path(name))

    def modified(self) -> dict[str, float]:
        """Return each non-hidden entry's modification time, in epoch seconds from the file system's clock."""
        return {
            name: status.getModificationTime() / 1000
            for name, status in self._visible().items()
        }

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Create or overwrite a file in place."""
        stream = self._fs.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_pending-{uuid.uuid4().hex}"
        self.write(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if the destination exists."""
        self._fs.mkdirs(self._path(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(self._path(new_name).toString())

    def withdraw(self, name: str) -> None:
        """Delete a single file written by this run."""
        self._fs.delete(self._path(name), False)
