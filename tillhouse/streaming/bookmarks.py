"""Job bookmarks for incremental file processing in batch jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.streaming.runner import CATCH_UP_OPTIONS, run_stream


def process_new_files(
    files: DataFrame,
    bookmark_dir: str,
    job: str,
    process: Callable[[DataFrame, str], object],
) -> None:
    """Call ``process`` on the ``file_stream`` rows that ``job`` has not yet processed, then advance its bookmark.

    Each job has its own bookmark (a checkpoint) under ``bookmark_dir``. A batch is committed only after ``process``
    returns. After a failure, the next run replays that batch with the same label before continuing.
    """

    def process_batch(batch: DataFrame, label: str) -> bool:
        process(batch, label)
        return True

    run_stream(files, f"{bookmark_dir}/{job}", process_batch, CATCH_UP_OPTIONS)
