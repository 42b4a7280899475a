"""Python worker utilities: package distribution, broadcast variables, input prefetching and per-stage caching."""

import gc
import zipfile
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice
from pathlib import Path
from threading import Lock, Timer

import pyarrow as pa
from pyspark import Broadcast, SparkFiles, TaskContext
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ship_lock = Lock()
_stage_caches = []
_MAX_PREFETCH_BATCHES = 2


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to all current and future executors with ``addPyFile``.

    If the package was imported from an archive, it was submitted with ``--py-files`` and executors already have it.
    """
    with _ship_lock:
        path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{_PACKAGE_DIR.name}-modules.zip",
        )
        if path.exists() or not _PACKAGE_DIR.is_dir():
            return
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(
            path, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(str(path))


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy it on exit. Results that use it must be materialized by then."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


class TaskInput(Iterator):
    """Iterator over a task's input batches that prefetches one batch whenever an output write stalls.

    Input and output share one socket. Some Linux kernels ignore ACKs while its receive buffer is overfull, so a worker
    that writes a lot between two reads can deadlock. Reading a batch from that buffer unblocks it.
    """

    def __init__(
        self, batches: Iterator[pa.RecordBatch], stall_seconds: float = 3.0
    ) -> None:
        self._batches = batches
        self._stall_seconds = stall_seconds
        self._ahead = deque()

    def __next__(self) -> pa.RecordBatch:
        return self._ahead.popleft() if self._ahead else next(self._batches)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Wrap an output write in a watchdog timer that prefetches a batch if the write stalls."""
        watchdog = Timer(self._stall_seconds, self._read_ahead)
        watchdog.start()
        try:
            yield
        finally:
            watchdog.cancel()
            watchdog.join()

    def _read_ahead(self) -> None:
        if len(self._ahead) < _MAX_PREFETCH_BATCHES:
            self._ahead.extend(islice(self._batches, 1))


def kept_for_stage[T: Callable](loader: T) -> T:
    """Cache the latest result of an expensive loader until the worker starts a task from another stage."""
    _stage_caches.append(lru_cache(maxsize=1)(loader))
    return _stage_caches[-1]


def begin_task() -> None:
    """Clear caches left over from an earlier stage, since Spark reuses workers for the lifetime of an executor."""
    _enter_stage(TaskContext.get().stageId())


@lru_cache(maxsize=1)
def _enter_stage(stage_id: int) -> None:
    for cache in _stage_caches:
        if cache.cache_info().currsize:
            cache.cache_clear()
            gc.collect()
    pa.default_memory_pool().release_unused()
