"""What Python workers keep in memory from task to task.

Spark hands its Python workers on from stage to stage. Whatever a worker keeps for one
stage would take up memory beside the work of all later ones, so it is dropped when the
worker turns to the texts of another stage.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext

T = TypeVar("T")

_kept: dict[Hashable, object] = {}
_stage: int | None = None
_task: int | None = None


def enter_stage() -> None:
    """Drops what this worker kept for another stage; each new task returns the memory that others freed."""
    global _stage, _task
    context = TaskContext.get()
    stage, task = (context.stageId(), context.taskAttemptId()) if context else (None, None)
    if stage != _stage:
        _kept.clear()
        _stage = stage
    if task != _task:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()  # that of numpy and Python too
        _task = task


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """The result of ``make``, which the tasks of one stage in this worker share."""
    enter_stage()
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]
