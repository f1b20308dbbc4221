"""I/O for small control files on any file system configured in Spark: local, HDFS or object store.

Only commit records and governance documents are read and written here. Table data always goes
through Spark's readers and writers.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


class Storage:
    """Hadoop ``FileSystem`` wrapper that resolves paths relative to a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._path_type(str(root))
        self._files = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        qualified_root = self._files.makeQualified(root_path)
        self.root: str = qualified_root.toString().rstrip("/")
        self.root_path: str = qualified_root.toUri().getPath().rstrip("/")
        self._authority: str = qualified_root.toUri().getAuthority() or ""

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path`` for Spark's readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str = "") -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._resolve(path))

    def holds_files(self, folder: str) -> bool:
        """Return whether ``folder`` contains a file at any depth."""
        return (
            self.exists(folder)
            and self._files.listFiles(self._resolve(folder), True).hasNext()
        )

    def is_under(self, file_uri: str, folder: str) -> bool:
        """Return whether a Spark input file URI refers to ``folder`` or a path inside it."""
        parsed_uri = urlsplit(file_uri)
        is_subpath = f"{unquote(parsed_uri.path)}/".startswith(
            f"{self.root_path}/{folder}/"
        )
        return is_subpath and parsed_uri.netloc == self._authority

    def entries(self, folder: str) -> dict[str, bool]:
        """List ``folder`` as ``{name: is_folder}``, sorted by name. Empty if it doesn't exist."""
        statuses = (
            self._files.listStatus(self._resolve(folder)) if self.exists(folder) else []
        )
        return dict(
            sorted(
                (status.getPath().getName(), status.isDirectory())
                for status in statuses
            )
        )

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted names of the immediate subfolders of ``folder``."""
        return [name for name, is_folder in self.entries(folder).items() if is_folder]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching the glob ``pattern``, if any."""
        matches = self._files.globStatus(self._resolve(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._resolve(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` if it already exists."""
        if self.exists(path):
            return False
        folder, _, _ = path.rpartition("/")
        temp_path = self._resolve(f"{folder}/_{generate_unique_name()}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._resolve(path)):
            raise OSError(f"Could not create {self.uri(path)}")
        return True

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        target_path = self._resolve(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path):
            raise FileExistsError(self.uri(target))
        if not self._files.rename(self._resolve(source), target_path):
            raise OSError(f"Could not move {self.uri(source)} to {self.uri(target)}")

    def remove(self, path: str) -> None:
        """Recursively delete ``path``. Use only on paths the caller created in the current run."""
        self._files.delete(self._resolve(path), True)

    def _resolve(self, path: str) -> JavaObject:
        return self._path_type(self.uri(path))
