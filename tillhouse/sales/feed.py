"""The rules of the sales feed: which files count, how fields are typed, what is valid and which version wins."""

from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    lit,
    md5,
    struct,
    xxhash64,
)

from tillhouse.functions.casts import try_date, try_number
from tillhouse.functions.text import (
    blank_to_null,
    cell_text,
    matches_fully,
    replace_prefix,
)
from tillhouse.functions.times import run_label_column
from tillhouse.operators.dedup import repartition_for_dedup, keep_latest
from tillhouse.operators.merge import replay_upserts
from tillhouse.operators.quality import Rule, filter_invalid_rows, filter_valid_rows

BRONZE_VIEW = "sales_bronze"
LATEST_VIEW = "sales_latest"

# The fields of a record in file order, then the lineage that the load adds.
FIELD_TYPES = {
    "sales_order_number": "string",
    "sales_order_linenumber": "decimal(10,0)",
    "order_date": "date",
    "customer_name": "string",
    "email": "string",
    "item": "string",
    "quantity": "decimal(10,0)",
    "unitprice": "decimal(38,4)",
    "tax": "decimal(38,4)",
    "status": "string",
}
LINEAGE_TYPES = {
    "file_row_number": "bigint",
    "file_content_key": "string",
    "file_name": "string",
}
ERROR_TYPES = (
    FIELD_TYPES
    | LINEAGE_TYPES
    | {"error_reason": "string", "created_ts": "timestamp_ntz"}
)
PROCESSED_TYPES = (
    FIELD_TYPES
    | LINEAGE_TYPES
    | dict.fromkeys(["created_ts", "modified_ts", "stg_modified_ts"], "timestamp_ntz")
)
FIELDS = list(FIELD_TYPES)
BRONZE_COLUMNS = [*FIELDS, *LINEAGE_TYPES, "stg_modified_ts"]
PARSERS = {
    "sales_order_linenumber": partial(try_number, precision=10, scale=0),
    "order_date": try_date,
    "quantity": partial(try_number, precision=10, scale=0),
    "unitprice": partial(try_number, precision=38, scale=4),
    "tax": partial(try_number, precision=38, scale=4),
}

# The reject reasons in the order in which they are tested. Zeros pass, and other fields are not checked.
VALIDATION_RULES = (
    Rule("Missing Sales Order Number", "sales_order_number IS NOT NULL"),
    Rule("Invalid Order Date", "order_date IS NOT NULL"),
    Rule("Invalid Quantity", "quantity >= 0"),
    Rule("Invalid Unit Price", "unitprice >= 0"),
)

# A sales line is identified by KEY. Within a run the version with the greatest RECENCY wins, and it then
# replaces the OVERWRITTEN columns of the stored line.
MERGE_KEY = ["sales_order_number", "order_date", "email", "item"]
RECENCY_COLUMNS = ["stg_modified_ts", "file_row_number", "file_name"]
VALUES = [name for name in FIELDS if name not in MERGE_KEY]
UPDATE_COLUMNS = [*VALUES, "file_name", "modified_ts"]


@dataclass(frozen=True)
class Feed:
    """The stage's folder in which a feed lands, the pattern of the file names to load, and the archive's folder."""

    prefix: str = "supply_sales/raw-data/"
    pattern: str = r".*supply_sales.*\.csv"
    archive_prefix: str = "supply_sales/archive/"

    def __post_init__(self) -> None:
        if not (
            self.prefix.endswith("/") and self.archive_prefix.endswith("/")
        ) or self.prefix.startswith("/"):
            raise ValueError("A prefix is relative to the stage and ends in '/'")
        if self.archive_prefix.startswith(self.prefix):
            raise ValueError(
                "An archive inside the landing folder would be loaded again"
            )

    def is_loaded(self) -> Column:
        """Whether the load reads the file ``file_name``. Other files under the prefix are only archived."""
        return col("file_name").startswith(self.prefix) & matches_fully(
            "file_name", self.pattern
        )

    def archive_name(self) -> Column:
        """Where the run at ``run_ts`` archives the file ``file_name``."""
        folder = concat(lit(self.archive_prefix), run_label_column("run_ts"), lit("/"))
        return replace_prefix("file_name", self.prefix, folder)


SUPPLY_SALES = Feed()


def is_loaded() -> Column:
    """``SUPPLY_SALES.is_loaded`` without a pattern, to be cheap per record: the prefix has the word asked for."""
    return col("file_name").startswith(SUPPLY_SALES.prefix) & col("file_name").endswith(
        ".csv"
    )


@cache
def record_hash() -> Column:
    """Two hashes of an untyped record and its number."""
    record = ["file_row_number", *map(cell_text, FIELDS)]
    return struct(
        *[xxhash64(lit(half), *record).alias(half) for half in ("high", "low")]
    )


def content_key(hashes: Column) -> Column:
    """An aggregate of a file's ``record_hash`` values that is equal just for the same records in the same order.

    Line ends, quoting and the size of the file play no part, and tasks can each take a share of the records.
    """
    return md5(concat_ws(":", bit_xor(hashes["high"]), bit_xor(hashes["low"]))).alias(
        "file_content_key"
    )


@cache
def _parse_fields() -> Column:
    typed = struct(
        *(PARSERS.get(name, blank_to_null)(name).alias(name) for name in FIELDS)
    )
    # Behind a generator each field is parsed once; a plain projection would be copied into every filter.
    return inline(array(typed))


def parse_records(records: DataFrame) -> DataFrame:
    """``records`` with the ten fields typed. Text stays as it is; empty and unreadable fields become null."""
    return records.select(
        _parse_fields(), *(name for name in records.columns if name not in FIELDS)
    )


def has_complete_merge_key() -> Column:
    """A valid line without e-mail or item never matches a stored one, so each run inserts it anew."""
    return isnotnull("email") & isnotnull("item")


def valid_records(bronze: DataFrame) -> DataFrame:
    return filter_valid_rows(bronze, VALIDATION_RULES)


def rejects(bronze: DataFrame, run_ts: Column) -> DataFrame:
    """The invalid records as rows of the error table."""
    return (
        filter_invalid_rows(bronze, VALIDATION_RULES)
        .withColumn("created_ts", run_ts)
        .select(*ERROR_TYPES)
    )


def latest_valid_records(bronze: DataFrame, *within: str) -> DataFrame:
    """The newest valid version of each line. Validation comes first, so a bad record hides no good one."""
    return keep_latest(valid_records(bronze), [*MERGE_KEY, *within], RECENCY_COLUMNS)


def latest_by_order_date(bronze: DataFrame) -> DataFrame:
    """``latest_valid`` with each order date's lines together, so that storing them takes no second shuffle."""
    versions = repartition_for_dedup(
        valid_records(bronze), MERGE_KEY, RECENCY_COLUMNS, "order_date", "part"
    )
    return latest_valid_records(versions, "part").drop("part")


def define_views(bronze: DataFrame) -> None:
    """Let the session's SQL read typed records as ``sales_bronze``, and each run's newest as ``sales_latest``."""
    bronze.createOrReplaceTempView(BRONZE_VIEW)
    latest = latest_valid_records(bronze.sparkSession.table(BRONZE_VIEW), "run_ts")
    latest.select(
        "run_ts", *BRONZE_COLUMNS, lit(1).cast("long").alias("rn")
    ).createOrReplaceTempView(LATEST_VIEW)


def to_processed_rows(latest: DataFrame, run_ts: Column) -> DataFrame:
    """Lines as the run at ``run_ts`` would insert them into the processed table."""
    return latest.withColumns({"created_ts": run_ts, "modified_ts": run_ts}).select(
        *PROCESSED_TYPES
    )


def replay_runs(latest_per_run: DataFrame) -> DataFrame:
    """The processed table after all runs: a line has the lineage of its first run and the values of its last."""
    return replay_upserts(
        to_processed_rows(latest_per_run, col("run_ts")),
        MERGE_KEY,
        UPDATE_COLUMNS,
        "created_ts",
    )
