"""Directory operations on Spark's configured file system: local, HDFS or an object store."""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

LEASE_SECONDS = 120.0


class Folder:
    """A directory path and its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._fs.makeQualified(self._at("")).depth()

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on any machine."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob, or an empty list if the folder is missing."""
        statuses = self._fs.globStatus(self._at(pattern))
        if not statuses:
            return []
        # Fetch the whole listing in one JVM call instead of several calls per entry.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.qualified()}/")[1:])

    def touch(self, name: str) -> None:
        self._fs.create(self._at(name), True).close()

    @contextmanager
    def lock(self, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
        """Hold an exclusive write lock on this folder, within and across applications.

        A writer creates a lock file and acquires the lock if it then sees no other unexpired one,
        which requires only consistent listings. A heartbeat renews the holder's lease, so the lock
        file of a crashed writer expires without needing cleanup.
        """
        lock_file = f"_claims/{uuid.uuid4().hex}"
        while not self._try_claim(lock_file, lease_seconds):
            time.sleep(random.uniform(0.05, 0.3))
        released = threading.Event()

        def renew_lease() -> None:
            while not released.wait(lease_seconds / 4):
                self.touch(lock_file)

        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            released.set()
            heartbeat.join()
            self._fs.delete(self._at(lock_file), False)

    def _try_claim(self, lock_file: str, lease_seconds: float) -> bool:
        self.touch(lock_file)
        created_at = self._fs.getFileStatus(self._at(lock_file)).getModificationTime()
        lock_statuses = self._fs.listStatus(self._at("_claims"))
        ages_ms = [
            created_at - status.getModificationTime() for status in lock_statuses
        ]
        if sum(age_ms < lease_seconds * 1000 for age_ms in ages_ms) == 1:
            return True
        self._fs.delete(self._at(lock_file), False)
        return False

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}" if name else self.path)

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _path_class(self):
        return self._class("org.apache.hadoop.fs.Path")

    @cached_property
    def _fs(self):
        return self._at("").getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A uniquely named folder created by this instance, which can therefore safely delete it."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._at(""))

    def remove(self, name: str) -> None:
        """Recursively delete a path inside the folder, ignoring missing paths."""
        if not name or ".." in name.split("/"):
            raise ValueError(f"{name!r} is not inside {self.path}")
        self._fs.delete(self._at(name), True)

    def hand_over(self, name: str, target: OwnedFolder) -> None:
        """Move a path inside the folder, if it exists, to the same relative path in ``target``."""
        if not name or ".." in name.split("/"):
            raise ValueError(f"{name!r} is not inside {self.path}")
        if self.exists(name) and not self._fs.rename(self._at(name), target._at(name)):
            raise OSError(f"{self.path}/{name} could not be moved to {target.path}.")

    def remove_all(self) -> None:
        self._fs.delete(self._at(""), True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._at(""))
