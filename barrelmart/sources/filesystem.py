"""File operations missing from the DataFrame API, for any file system Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Path arguments are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self.own_subfolders: set[str] = set()
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(self._settings)

    def path(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{relative_path}"

    def uri(self, relative_path: str) -> str:
        """Return the fully qualified URI, which resolves identically for every reader."""
        return self._files.makeQualified(self._locate(relative_path)).toString()

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._locate(relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        entries = self._files.listStatus(self._locate(relative_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, relative_path: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._locate(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, relative_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        if not self._files.rename(self._locate(source), self._locate(target)):
            raise OSError(
                f"could not rename {self.path(source)} to {self.path(target)}"
            )

    def put_in_place(self, source: str, target: str) -> None:
        """Rename a file, overwriting the target if it exists."""
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        path = self._hadoop_path(self.uri(target))
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(path.toUri(), self._settings)
        file_context.rename(self._hadoop_path(self.uri(source)), path, options)

    def new_subfolder(self, parent: str) -> str:
        """Return a unique path under ``parent`` and track it as owned by this instance."""
        relative_path = f"{parent}/{uuid.uuid4().hex}"
        self.own_subfolders.add(relative_path)
        return relative_path

    def remove_own(self, relative_path: str) -> None:
        """Delete a folder returned by :meth:`new_subfolder`. Any other path raises ``KeyError``."""
        self.own_subfolders.remove(relative_path)
        self._files.delete(self._locate(relative_path), True)

    def _locate(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))
