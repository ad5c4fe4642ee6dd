"""File utilities for any file system accessible to the cluster (HDFS, S3, local)."""

import json
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from delaylake.errors import TableBusyError

LEASE_SECONDS = 300

_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")
_RACE_CONDITION_ERRORS = ("FileAlreadyExistsException", "FileNotFoundException")


class DiskUsage(NamedTuple):
    """File count and total size of a directory."""

    files: int
    bytes: int


class FileInfo(NamedTuple):
    """A file's path relative to the listing root, its size and its modification time."""

    path: str
    bytes: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark readers skip the file because of its name or a parent directory's name."""
        return any(
            name.startswith(".") or name.startswith("_") and "=" not in name
            for name in self.path.split("/")
        )


class SharedPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def usage(self) -> DiskUsage:
        """Return the count and total size of the files at or below this path."""
        summary = self._fs.getContentSummary(self._path)
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def children(self) -> list["SharedPath"]:
        """Return the directory's immediate children, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [self._at(entry.getPath()) for entry in entries]

    def walk(self) -> Iterator[FileInfo]:
        """Recursively yield files, including hidden ones. Yield nothing if the path is missing."""
        pending_dirs = [("", self._path)] if self.exists() else []
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for entry in self._fs.listStatus(directory):
                path = entry.getPath()
                if entry.isDirectory():
                    pending_dirs.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield FileInfo(
                        prefix + path.getName(),
                        entry.getLen(),
                        entry.getModificationTime(),
                    )

    def claim_until_exit(self) -> None:
        """Create a new directory that is deleted recursively when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def claim_for_block(self) -> Iterator[None]:
        """Create a new directory that is deleted recursively when the context exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    @contextmanager
    def leased(self, timeout_seconds: float) -> Iterator[None]:
        """Hold a lock file at this path for the duration of the context.

        A heartbeat renews the lease periodically, so it expires if the process is killed.
        """
        deadline = time.monotonic() + timeout_seconds
        while not self._take_lease():
            if time.monotonic() >= deadline:
                raise TableBusyError(f"another job holds {self}")
            time.sleep(1)
        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(LEASE_SECONDS / 5):
                self.write_json(True)

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
            self._fs.delete(self._path, False)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write a small JSON file, creating parent directories as needed."""
        stream = self._fs.create(self._path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def _at(self, hadoop_path: JavaObject) -> "SharedPath":
        """Return another path on the same file system, reusing the handle to avoid a lookup."""
        new_path = copy(self)
        new_path._path = hadoop_path
        return new_path

    def _take_lease(self) -> bool:
        try:
            if self._fs.createNewFile(self._path):
                return True
            renewed_at = self._fs.getFileStatus(self._path).getModificationTime() / 1000
        except Py4JJavaError as error:
            if _java_exception_name(error) not in _RACE_CONDITION_ERRORS:
                raise
            return False
        if is_expired := time.time() - renewed_at > LEASE_SECONDS:
            self.write_json(True)
        return is_expired


class AtomicJsonStore:
    """A crash-safe store for a small JSON value. Readers never see a partial write.

    Writes alternate between two files, so the latest complete version is never overwritten.
    """

    def __init__(self, folder: SharedPath):
        self._files = [folder / "even.json", folder / "odd.json"]

    def read(self) -> Any:
        """Return the latest fully written value, or None if there is none."""
        return self._latest()[1]

    def write(self, value: Any) -> None:
        """Replace the value. Not safe for concurrent writers."""
        version = self._latest()[0] + 1
        self._files[version % 2].write_json([version, value])

    def _latest(self) -> list:
        entries = [[0, None]]
        for file in self._files:
            try:
                if file.exists():
                    entries.append(file.read_json())
            except json.JSONDecodeError:
                continue
            except Py4JJavaError as error:
                if _java_exception_name(error) not in _PARTIAL_WRITE_ERRORS:
                    raise
        return max(entries, key=lambda entry: entry[0])


def _java_exception_name(error: Py4JJavaError) -> str:
    return error.java_exception.getClass().getSimpleName()
