"""Basic file operations on any file system accessible through the session's Hadoop client."""

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

MAX_CONCURRENT_DELETES = 16
GLOB_CHAR_PATTERN = r"[\\*?\[\]{}]"


class StoragePath:
    """A file or folder path, resolved the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch as one string, "{path,path}", since a streaming table accumulates thousands of entries.
        apache = self._spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._path))
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.uri()}/")[1:])

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._fs.mkdirs(self._path)

    def create(self, text: str = "") -> None:
        """Write a new small file. Fails if it exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename to ``path``, which must not already exist."""
        target = StoragePath(self._spark, path)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri()} to {path}")

    def remove(self, subfolder_glob: str | None = None) -> None:
        """Delete a folder created by this run, removing ``subfolder_glob`` matches in parallel."""
        if subfolder_glob:
            pattern = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                self._literal(), subfolder_glob
            )
            matched_paths = [
                status.getPath() for status in self._fs.globStatus(pattern) or ()
            ]
            with ThreadPoolExecutor(MAX_CONCURRENT_DELETES) as pool:
                list(pool.map(lambda path: self._fs.delete(path, True), matched_paths))
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a folder created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)

    def _literal(self) -> str:
        return re.sub(GLOB_CHAR_PATTERN, r"\\\g<0>", self.uri())
