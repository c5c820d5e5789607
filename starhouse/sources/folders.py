"""Directory listing and small text file I/O on any Hadoop file system available to Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._make_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._make_path(self._root, name)

    def url(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._root).toUri().getPath()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def subfolders(self, name: str = ".") -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``name``, or an empty list if it is missing."""
        entries = self._files.listStatus(self._child(name)) if self.has(name) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def data_files(self, name: str) -> list[str]:
        """Return the sorted names of the files directly in ``name``, excluding hidden and metadata files."""
        file_names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
            if entry.isFile()
        )
        return sorted(name for name in file_names if not name.startswith(("_", ".")))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, creating parent directories as needed. Fail if the target exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(self._child(name), target):
            raise FileExistsError(target.toString())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fail if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted on application exit or by :meth:`remove`."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)
