"""Persistent progress tracking, so a restarted run can skip completed steps."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from typing import Any

from wardlake.sources.store import Store

log = logging.getLogger(__name__)

_FINISHED_MARKER = "_FINISHED"


class ProgressTracker:
    """Tracks the completed steps of a job run in the job's output store."""

    def __init__(self, store: Store, job: str, run_id: str):
        self.job = job
        self.run_id = run_id
        self.folder = store.root / "runs" / job / run_id

    @classmethod
    def history(cls, store: Store, job: str) -> list[ProgressTracker]:
        """Return a tracker for each run of the job, sorted by run ID."""
        return [
            cls(store, job, run.name)
            for run in (store.root / "runs" / job).subfolders()
        ]

    def is_done(self, step: str) -> bool:
        return self.folder.has_note(f"{step}.json")

    def result(self, step: str) -> Any:
        return json.loads(self.folder.read_note(f"{step}.json"))

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run the step unless already completed, and return its JSON-serializable result.

        Actions must be idempotent, since a run can be interrupted before the result is saved.
        """
        if self.is_done(step):
            log.info("%s %s: %s is already done", self.job, self.run_id, step)
            return self.result(step)
        result = action()
        self.folder.write_note(f"{step}.json", json.dumps(result))
        return result

    @property
    def finished(self) -> bool:
        return self.folder.has_note(_FINISHED_MARKER)

    def finish(self) -> None:
        if not self.finished:
            self.folder.write_note(_FINISHED_MARKER)
