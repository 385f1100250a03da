"""Named job steps, so that errors identify the step that failed."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]


class StepFailed(RuntimeError):
    """Raised when a job step fails. Subsequent steps are not run."""

    def __init__(self, job: str, step: str, cause: Exception):
        super().__init__(f"{job} failed in step '{step}': {cause}")
        self.job = job
        self.step = step


class Job:
    """A job with named steps. ``progress`` receives each step's name as it starts and can raise to abort the job."""

    def __init__(self, name: str, progress: ProgressCallback | None = None):
        self.name = name
        self._progress = progress

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        log.info("%s: %s", self.name, name)
        try:
            if self._progress:
                self._progress(name)
            yield
        except Exception as error:
            raise StepFailed(self.name, name, error) from error
