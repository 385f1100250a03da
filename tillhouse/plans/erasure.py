"""Apply customer erasure requests to all three layers, and verify that no stored file retains their data.

Tables are replaced rather than edited in place, so an erasure leaves superseded copies. This job reports them without
deleting them, and writes no proof of erasure until the lake's retention job has removed them. Source systems are not
modified: unless the customers are erased there too, the next ingestion reloads them.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from tillhouse.catalog.registry import Layer, describe_table
from tillhouse.marts.gold import GOLD
from tillhouse.marts.silver import SILVER
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.customer_marts import (
    gold_bookmark,
    pending_layer,
    run_customer_marts,
    silver_bookmark,
)
from tillhouse.plans.ingestion import (
    SERVICES,
    UNREADABLE_FOLDER,
    bronze_folder,
    run_bronze_ingest,
    service_folder,
)
from tillhouse.plans.steps import Job, ProgressCallback
from tillhouse.scratch import materialize, shared_folder, unique_name
from tillhouse.session import run_concurrently, create_literal_df
from tillhouse.sources.files import without_wildcards
from tillhouse.sources.storage import (
    DRAFTS_FOLDER,
    READY_FOLDER,
    SUPERSEDED_FOLDER,
    Folder,
    TemporaryFolder,
    finish_replacements,
    qualify_path,
    replace_dataset,
)
from tillhouse.sources.tables import read_with_inferred_schema

TABLES_BY_LAYER = {
    "bronze": tuple(SERVICES),
    "silver": tuple(SILVER),
    "gold": tuple(GOLD),
}
# A customer's rows are deleted from these bronze tables. Orders are retained for accounting, with PII columns nulled.
PII_TABLES = ("shop_customers", "logins", "support_items", "campaign_touches")
PII_ORDER_COLUMNS = ("customer_id", "device_id", "card_token")
ERASURE_RECORDS_FOLDER = "_erasures"


class IncompleteErasureError(RuntimeError):
    """Raised when ``folders`` still contain erased customers' rows, or are incomplete drafts that cannot be verified."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Remove or republish these folders, then run the erasure again: {', '.join(folders)}"
        )
        self.folders = folders


def _dataset_parent_folders(bronze: Layer, silver: Layer, gold: Layer) -> list[str]:
    """Return the parent folders of the lake's datasets."""
    service_folders = sorted({service_folder(bronze.path, table) for table in SERVICES})
    return [
        *service_folders,
        f"{bronze.path}/{UNREADABLE_FOLDER}",
        silver.path,
        pending_layer(silver).path,
        gold.path,
    ]


class CustomerErasure:
    """Erases every non-null ``customer_id`` in ``requests`` from the bronze, silver and gold ``layers``.

    Row counts are persisted under ``_erasures`` in gold, so a restarted run still reports the pre-erasure counts.
    """

    def __init__(
        self,
        layers: tuple[Layer, Layer, Layer],
        requests: DataFrame,
        progress: ProgressCallback | None = None,
    ):
        self._spark = requests.sparkSession
        self._layers = layers
        self._job = Job("erasure", progress)
        customer_ids_df = (
            requests.select(col("customer_id").cast("bigint")).dropna().distinct()
        )
        self._customers = materialize(
            customer_ids_df.withColumn("_erased", lit(True)), "erased"
        )
        self._records = Folder(
            self._spark, f"{layers[2].path}/{ERASURE_RECORDS_FOLDER}"
        )
        self._number = 1 + sum(
            name.startswith("proof-") for name in self._records.names()
        )

    def _marked(self, df: DataFrame, spread_by: str) -> DataFrame:
        return lookup_join(
            df, self._customers, "customer_id", "left", spread_by=spread_by
        )

    def _counts(self, datasets: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
        """Return each dataset's total row count and the number of rows that belong to erased customers."""
        customer_ids_df = union_by_name(
            df.select(
                lit(name).alias("name"), *{"customer_id"}.intersection(df.columns)
            )
            for name, df in datasets.items()
        )
        # Pre-aggregate to one row per customer and dataset so that the join has no hot key.
        flagged_df = (
            customer_ids_df.groupBy("name", "customer_id")
            .count()
            .join(self._customers, "customer_id", "left")
        )
        totals_df = flagged_df.groupBy("name").agg(
            F.sum("count"), expr("sum(if(_erased, count, 0))")
        )
        return dict.fromkeys(datasets, (0, 0)) | {
            name: (total, matches) for name, total, matches in totals_df.collect()
        }

    def _table_counts(self, phase: str) -> DataFrame:
        table_layers = {
            table: (name, layer)
            for name, layer in zip(TABLES_BY_LAYER, self._layers)
            for table in TABLES_BY_LAYER[name]
        }
        counts = self._counts(
            {
                table: self._spark.table(layer.name(table))
                for table, (_, layer) in table_layers.items()
            }
        )
        schema = f"layer string, table_name string, rows_{phase} bigint, matches_{phase} bigint"
        return create_literal_df(
            self._spark,
            [(table_layers[table][0], table, *counts[table]) for table in table_layers],
            schema,
        )

    def _erase_from(self, folder: str) -> None:
        """Rewrite one bronze dataset without the requested customers' data. Skip it if no rows match."""
        df = self._spark.read.option("mergeSchema", "true").parquet(
            without_wildcards(folder)
        )
        flagged_df = self._marked(df, df.columns[0])
        is_retained = isnull("_erased")
        if flagged_df.filter(~is_retained).isEmpty():
            return
        if folder == bronze_folder(self._layers[0].path, "shop_orders"):
            scrubbed_df = flagged_df.withColumns(
                {column: when(is_retained, col(column)) for column in PII_ORDER_COLUMNS}
            )
        else:
            scrubbed_df = flagged_df.filter(is_retained)
        replace_dataset(scrubbed_df.select(df.columns), folder)

    def _refresh(self) -> None:
        for layer_name, layer in zip(TABLES_BY_LAYER, self._layers):
            for table in TABLES_BY_LAYER[layer_name]:
                self._spark.catalog.refreshTable(layer.name(table))

    def erase(self) -> None:
        """Erase the customers from bronze, then rebuild silver and gold. This operation is idempotent."""
        spark, (bronze, silver, gold) = self._spark, self._layers
        folders = {
            table: bronze_folder(bronze.path, table)
            for table in (*PII_TABLES, "shop_orders")
        }
        with self._job.step("count"):
            for parent in _dataset_parent_folders(*self._layers):
                finish_replacements(spark, parent)
            for table, folder in folders.items():
                definition = describe_table(spark, bronze.name(table))
                if definition.partition_columns or definition.location != qualify_path(
                    spark, folder
                ):
                    raise ValueError(
                        f"{bronze.name(table)} is not laid out as the ingestion writes it"
                    )
            self._refresh()
            if not self._records.exists(f"before-{self._number}"):
                replace_dataset(
                    self._table_counts("before"),
                    f"{self._records.path}/before-{self._number}",
                )
        with self._job.step("bronze"):
            quarantine_path = f"{bronze.path}/{UNREADABLE_FOLDER}/support_items"
            run_concurrently(
                spark, self._erase_from, [*folders.values(), quarantine_path]
            )
            self._refresh()
        with self._job.step("marts"):
            gold_bookmarks = [gold_bookmark(spark, mart, silver, gold) for mart in GOLD]
            if any(
                bookmark.has_unseen()
                for bookmark in [
                    silver_bookmark(spark, bronze.database, silver, SILVER),
                    *gold_bookmarks,
                ]
            ):
                run_customer_marts(spark, bronze.database, silver, gold)

    def _datasets(self, *sub_folders: str) -> Iterator[str]:
        for parent in _dataset_parent_folders(*self._layers):
            for folder in (
                Folder(self._spark, f"{parent}/{name}") for name in sub_folders
            ):
                yield from (
                    f"{folder.path}/{name}"
                    for name in folder.names()
                    if not name.startswith(("_", "."))
                )

    def prove(self) -> DataFrame:
        """Rescan all datasets, including superseded and unregistered ones, then write and return the proof of erasure."""
        with self._job.step("verify"):
            options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
            reader = self._spark.read.schema("customer_id bigint").options(**options)
            folders = self._datasets("", READY_FOLDER, SUPERSEDED_FOLDER)
            counts = self._counts(
                {
                    folder: reader.parquet(without_wildcards(folder))
                    for folder in folders
                }
            )
            failed_folders = [
                folder for folder, (_, matches) in counts.items() if matches
            ]
            failed_folders += self._datasets(DRAFTS_FOLDER)
            if failed_folders:
                raise IncompleteErasureError(failed_folders)
        with self._job.step("proof"):
            before_path, proof_path = (
                f"{self._records.path}/{name}-{self._number}"
                for name in ("before", "proof")
            )
            proof_df = self._table_counts("after").join(
                self._spark.read.parquet(before_path), ["layer", "table_name"]
            )
            count_cols = [
                "rows_before",
                "rows_after",
                "matches_before",
                "matches_after",
            ]
            replace_dataset(
                proof_df.select("layer", "table_name", *count_cols), proof_path
            )
        return self._spark.read.parquet(proof_path)


def run_erasure(
    layers: tuple[Layer, Layer, Layer],
    requests: DataFrame,
    progress: ProgressCallback | None = None,
) -> DataFrame:
    """Erase the requested customers from an existing lake; return total and matching row counts per table, before and after.

    The ``verify`` step fails and lists the affected folders while any superseded copy still contains an erased customer.
    """
    erasure = CustomerErasure(layers, requests, progress)
    erasure.erase()
    return erasure.prove()


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a temporary lake, erase the customers in ``erasure_requests``, and return the per-table proof of erasure."""
    lake = TemporaryFolder(spark, shared_folder(spark), "lake")
    layers = tuple(
        Layer(unique_name(layer_name), f"{lake.path}/{layer_name}")
        for layer_name in TABLES_BY_LAYER
    )
    run_bronze_ingest(spark, "dev", data_dir, data_dir, layers[0])
    run_customer_marts(spark, layers[0].database, *layers[1:])
    erasure = CustomerErasure(
        layers, read_with_inferred_schema(spark, data_dir, "erasure_requests")
    )
    erasure.erase()
    # This call created the lake, so it can safely delete the superseded copies.
    for parent in _dataset_parent_folders(
        *(Layer(layer_name, layer_name) for layer_name in TABLES_BY_LAYER)
    ):
        lake.discard(f"{parent}/{SUPERSEDED_FOLDER}")
    return erasure.prove()
