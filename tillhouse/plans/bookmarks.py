"""Job bookmarks that track which input files have been processed."""

import json
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog.registry import describe_table, table_name
from tillhouse.sources.files import without_wildcards
from tillhouse.sources.storage import Folder


class TableBookmark:
    """Compares the current files of ``tables`` with those recorded by the job's last successful run.

    Unlike a streaming checkpoint, a bookmark can also be committed by a full load.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_path: str,
        database: str,
        tables: Iterable[str],
    ):
        self._spark = spark
        self._folder = Folder(spark, checkpoint_path)
        self._names = {table: table_name(database, table) for table in tables}
        last_run = max(
            (name for name in self._folder.names() if name.isdigit()), default=None
        )
        self.run = int(last_run or 0) + 1
        self._seen = json.loads(self._folder.read_text(last_run)) if last_run else {}
        for name in self._names.values():
            spark.catalog.refreshTable(name)
        self._files = {
            table: sorted(spark.table(name).inputFiles())
            for table, name in self._names.items()
        }

    def has_unseen(self, *tables: str) -> bool:
        return any(
            self._files[table] != self._seen.get(table)
            for table in tables or self._files
        )

    def replaced(self) -> list[str]:
        """Return the tables with files removed since the last run, meaning their changes were not append-only."""
        return [
            table
            for table, files in self._files.items()
            if not set(self._seen.get(table, ())) <= set(files)
        ]

    def unseen(self, table: str) -> DataFrame:
        """Read the table's unprocessed files without opening any others."""
        definition = describe_table(self._spark, self._names[table])
        new_files = sorted(
            set(self._files[table]).difference(self._seen.get(table, ()))
        )
        if not new_files:
            return self._spark.table(self._names[table]).limit(0)
        reader = self._spark.read.schema(definition.schema).options(
            **definition.file_format.options
        )
        if definition.partition_columns:
            reader = reader.option("basePath", definition.location)
        return reader.load(
            [without_wildcards(unquote(file)) for file in new_files],
            definition.file_format.name,
        )

    def advance(self) -> None:
        """Commit the run as successful, recording the files listed when the bookmark was opened."""
        self._folder.create_text(
            f"{self.run:010d}", json.dumps(self._seen | self._files)
        )
