"""Identity resolution and near-duplicate detection for customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower

from tillhouse.marts.silver import load
from tillhouse.operators.graph import find_connected_components, build_token_memberships
from tillhouse.operators.similarity import find_similar_records
from tillhouse.operators.skew import lookup_join

# An email or phone number shared by more accounts than this is treated as a placeholder and not used for matching.
MAX_ACCOUNTS_PER_CONTACT = 20
MAX_NAME_EDITS = 2


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group silver customers linked by email or phone, returning each with its group's lowest ID and size."""
    contacts = build_token_memberships(customers, "customer_id", ["email", "phone"])
    shared_tokens = (
        contacts.groupBy("token")
        .count()
        .filter(col("count").between(2, MAX_ACCOUNTS_PER_CONTACT))
    )
    groups = find_connected_components(
        lookup_join(contacts, shared_tokens, "token", "left_semi", spread_by="member")
    )
    return customers.join(
        groups.withColumnRenamed("member", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("person_id"),
        coalesce("group_size", lit(1)).alias("account_count"),
    )


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Return pairs of silver customers with the same postal code and names within edit distance 2, ignoring case."""
    names = customers.select(
        col("customer_id").alias("id"),
        lower("postal_code").alias("block"),
        lower("full_name").alias("text"),
    )
    return find_similar_records(names.dropna(), MAX_NAME_EDITS).toDF(
        "customer_a", "customer_b", "postal_code", "distance"
    )


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts to persons by transitively matching on email addresses and phone numbers."""
    return resolve_identities(load(spark, data_dir, "silver_customers"))


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate account pairs by fuzzy matching names within each postal code."""
    return find_similar_names(load(spark, data_dir, "silver_customers"))
