"""Compare every query that can be expressed in SQL against its DuckDB reference."""

import pytest

from tillhouse.analytics import (
    campaigns,
    customers,
    freshness,
    identity,
    integrity,
    pricing,
    products,
    risk,
    support,
)
from tillhouse.analytics import duckdb_sql as analytics_sql
from tillhouse.catalog import duckdb_sql as catalog_sql
from tillhouse.catalog import governance, item_schema
from tillhouse.marts import duckdb_sql as marts_sql
from tillhouse.marts import queries as marts
from tillhouse.plans import daily_report, ingestion, lake
from tillhouse.plans import duckdb_sql as plans_sql
from tillhouse.reporting import duckdb_sql as reporting_sql
from tillhouse.reporting import pages, results
from tillhouse.sales import audits, changes, diagnostics, revenue
from tillhouse.sales import duckdb_sql as sales_sql

STATEMENTS = {
    changes.sales_merge_changes: sales_sql.MERGE_CHANGES,
    changes.sales_history: sales_sql.LINE_HISTORY,
    changes.sales_stale_overwrites: sales_sql.STALE_OVERWRITES,
    changes.sales_null_key_duplicates: sales_sql.NULL_KEY_DUPLICATES,
    changes.sales_collapsed_lines: sales_sql.COLLAPSED_LINES,
    audits.sales_load_audit: sales_sql.LOAD_AUDIT,
    audits.sales_field_profile: sales_sql.FIELD_PROFILE,
    audits.sales_open_rejects: sales_sql.OPEN_REJECTS,
    revenue.sales_revenue_rollup: sales_sql.REVENUE_ROLLUP,
    revenue.sales_restatements: sales_sql.RESTATEMENTS,
    revenue.sales_customer_match: sales_sql.BUYER_MATCHES,
    diagnostics.stage_objects: sales_sql.STAGE_OBJECTS,
    diagnostics.record_lines: sales_sql.RECORD_LINES,
    diagnostics.redelivered_files: sales_sql.REDELIVERED_FILES,
    diagnostics.archive_locations: sales_sql.ARCHIVE_LOCATIONS,
    diagnostics.number_readings: sales_sql.PARSED_NUMBERS,
    diagnostics.date_readings: sales_sql.PARSED_DATES,
    diagnostics.rejects_as_sent: sales_sql.RAW_REJECTS,
    diagnostics.accepted_records: sales_sql.ACCEPTED_RECORDS,
    diagnostics.verdicts_per_run: sales_sql.VALIDATION_COUNTS_PER_RUN,
    diagnostics.ranked_versions: sales_sql.RANKED_VERSIONS,
    diagnostics.last_merge: sales_sql.LAST_MERGE,
    diagnostics.last_updates: sales_sql.LAST_UPDATES,
    diagnostics.last_inserts: sales_sql.LAST_INSERTS,
    ingestion.relational_ingest: plans_sql.RELATIONAL_COLUMN_COUNTS,
    ingestion.keyvalue_ingest: plans_sql.UNWRAPPED_ITEMS,
    ingestion.bronze_ingest: plans_sql.BRONZE_TABLE_COUNTS,
    lake.lake_refresh: plans_sql.REVISED_FIGURES,
    lake.bronze_snapshot_changes: plans_sql.CHANGED_VALUES,
    item_schema.schema_discovery: catalog_sql.ATTRIBUTE_USAGE,
    item_schema.item_schema_drift: catalog_sql.MONTHLY_DRIFT,
    governance.governed_view: catalog_sql.PERMITTED_COLUMNS,
    marts.pre_processing: marts_sql.CLEAN_LINES,
    marts.silver_customers: marts_sql.CLEAN_CUSTOMERS,
    marts.silver_tickets: marts_sql.CURRENT_TICKETS,
    marts.silver_touches: marts_sql.FLAT_TOUCHES,
    marts.purchase_behavior: marts_sql.PURCHASES_PER_CUSTOMER,
    marts.churn_prediction: marts_sql.CHURN_RISK,
    marts.omni_channel_engagement: marts_sql.CHANNEL_ENGAGEMENT,
    marts.fraud_detection: marts_sql.SUSPICIOUS_ORDERS,
    marts.pricing_trends: marts_sql.PRICE_TRENDS,
    marts.customer_profile: marts_sql.COMBINED_PROFILE,
    marts.customer_marts_run: marts_sql.PUBLISHED_TABLE_COUNTS,
    daily_report.daily_report: plans_sql.REPORT_TABLE_ROWS,
    results.query_to_result: reporting_sql.CUSTOMER_SPEND_AS_TEXT,
    pages.html_report_pages: reporting_sql.CUSTOMER_PAGES,
    integrity.bronze_integrity_audit: analytics_sql.FOREIGN_KEY_COUNTS,
    integrity.order_reconciliation: analytics_sql.ORDER_FINDINGS,
    freshness.arrival_delays: analytics_sql.DELAY_PERCENTILES,
    customers.rfm_scores: analytics_sql.QUINTILE_SCORES,
    customers.cohort_retention: analytics_sql.COHORTS,
    customers.rolling_active_customers: analytics_sql.ACTIVE_BUYERS,
    customers.engagement_sessions: analytics_sql.SESSIONS,
    products.revenue_cube: analytics_sql.SALES_CUBE,
    products.top_products: analytics_sql.BEST_SELLERS,
    products.basket_pairs: analytics_sql.PAIR_AFFINITIES,
    products.frequent_itemsets: analytics_sql.BUNDLE_CANDIDATES,
    campaigns.campaign_funnel: analytics_sql.FUNNEL,
    campaigns.campaign_attribution: analytics_sql.LAST_CLICKS,
    support.support_resolution: analytics_sql.RESOLUTION_METRICS,
    pricing.discount_depth: analytics_sql.DISCOUNTS,
    pricing.price_index: analytics_sql.CHAINED_PRICE_INDEX,
    pricing.price_outliers: analytics_sql.PRICE_OUTLIERS,
    pricing.price_elasticity: analytics_sql.ELASTICITIES,
    risk.account_takeover: analytics_sql.SUSPECTED_TAKEOVERS,
    risk.fraud_rings: analytics_sql.RINGS,
    risk.fraud_proximity: analytics_sql.CHARGEBACK_DISTANCE,
    identity.customer_identity: analytics_sql.RESOLVED_IDENTITIES,
    identity.near_duplicate_customers: analytics_sql.SIMILAR_NAMES,
}
FINGERPRINTED = {
    diagnostics.last_merge,
    diagnostics.last_updates,
    diagnostics.last_inserts,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    for comparison in comparisons[query]:
        comparison.result()
