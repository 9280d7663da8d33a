"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_LOCK_NAME = "_lock"

# A lock is held only for a few renames, so after this long its holder is assumed to have crashed.
_STALE_LOCK_SECONDS = 300

# Create-if-absent is not atomic on a local file system, so serialize attempts across threads.
_acquire_mutex = threading.Lock()


class Folder:
    """A folder accessed through Spark's Hadoop configuration. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._holder: int | None = None

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self, name: str = "") -> None:
        """Create the folder, or a subfolder, if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._fs.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Atomic on HDFS, POSIX and hierarchical object stores."""
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Callers must pass only entries they created."""
        self._fs.delete(self._at(name), True)

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Hold an exclusive, reentrant lock on this folder, blocking until it is acquired."""
        if self._holder == threading.get_ident():
            yield
            return
        while not self._claim():
            time.sleep(0.05)
        self._holder = threading.get_ident()
        try:
            yield
        finally:
            self._holder = None
            self.remove(_LOCK_NAME)

    def _claim(self) -> bool:
        with _acquire_mutex:
            try:
                if self._fs.createNewFile(self._at(_LOCK_NAME)):
                    return True
            except Py4JJavaError:
                if not self.exists(_LOCK_NAME):
                    raise
        # The holder may release the lock during the staleness check.
        with suppress(Py4JJavaError, OSError):
            locked_at = (
                self._fs.getFileStatus(self._at(_LOCK_NAME)).getModificationTime()
                / 1000
            )
            if time.time() - locked_at > _STALE_LOCK_SECONDS:
                self.rename(_LOCK_NAME, f"{_LOCK_NAME}-abandoned-{locked_at:.0f}")
        return False


class TemporaryFolder(Folder):
    """A new, randomly named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/clippulse-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._at(""))

    def discard(self) -> None:
        """Delete the folder immediately."""
        self.remove("")
