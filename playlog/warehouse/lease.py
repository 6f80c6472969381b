"""An exclusive lease that limits a warehouse to one writer at a time."""

import threading
import time
from typing import Self

from pyspark.sql import SparkSession

from playlog.sources import files

LEASE_SECONDS = 600.0
POLL_SECONDS = 1.0


class WarehouseBusy(RuntimeError):
    """Raised when another run holds, or may have acquired, the write lease."""


class Lease:
    """A lease backed by a numbered lock file, renewed periodically and deleted on release.

    A killed run leaves its lock file behind. The file expires after ``seconds`` and the next run acquires
    the next sequence number, so stale locks need no manual cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: float = LEASE_SECONDS,
        wait_seconds: float = 0.0,
    ):
        self._spark = spark
        self._folder = folder
        self._seconds = seconds
        self._wait_seconds = wait_seconds
        self._renewed = 0.0
        self._own_file = ""
        self._released = threading.Event()
        self._renewal = threading.Thread(target=self._keep_fresh, daemon=True)

    def __enter__(self) -> Self:
        deadline = time.monotonic() + self._wait_seconds
        while not self._try_to_take():
            if time.monotonic() >= deadline:
                raise WarehouseBusy(f"another run holds the lease in {self._folder}")
            time.sleep(POLL_SECONDS)
        self._renewal.start()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._released.set()
        self._renewal.join()
        file_system, lock_path = files.resolve_hadoop_path(self._spark, self._own_file)
        file_system.delete(lock_path, False)

    def check(self) -> None:
        """Raise if the lease has expired, since another run may have acquired it."""
        if self._is_stale(self._renewed):
            raise WarehouseBusy(f"the lease in {self._folder} was not renewed in time")

    def _try_to_take(self) -> bool:
        self._renewed = time.time()
        latest_id, mtime = max(
            files.list_modification_times(self._spark, self._folder).items(),
            default=("0", 0.0),
        )
        self._own_file = f"{self._folder}/{int(latest_id) + 1:012d}"
        return self._is_stale(mtime) and files.create_marker(
            self._spark, self._own_file
        )

    def _is_stale(self, renewed_at: float) -> bool:
        return time.time() - renewed_at >= self._seconds

    def _keep_fresh(self) -> None:
        while not self._released.wait(self._seconds / 4) and not self._is_stale(
            self._renewed
        ):
            started_at = time.time()
            file_system, lock_path = files.resolve_hadoop_path(
                self._spark, self._own_file
            )
            file_system.create(lock_path, True).close()
            self._renewed = started_at
