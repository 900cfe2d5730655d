"""Role-based access control for the curated orders."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.governance import grants, overviews
from orderlake.governance.statements import AccessDenied, run_query_as_role
from orderlake.governance.views import (
    SENSITIVE_COLUMNS,
    create_restricted_view,
    without_columns,
)
from orderlake.lake import Lake
from orderlake.operators.daily_reports import report_statements
from orderlake.plans import sql
from orderlake.plans.reports import (
    ORDERS_BY_COUNTRY_SQL,
    REPORT_DAY,
    REVENUE_BY_CATEGORY_SQL,
)
from orderlake.plans.staging import create_lake_with_orders
from orderlake.sources.catalog import CatalogEntry
from orderlake.sources.tables import load_table, register_table, create_inline_table

_REPORT_SCHEMA = """
    role_name string, report string, group_value string, status string, orders bigint,
    measure double
"""


def exclude_columns(
    spark: SparkSession, data_dir: str, excluded: tuple[str, ...] = SENSITIVE_COLUMNS
) -> DataFrame:
    """Return the curated orders with the excluded columns (amount by default) inaccessible."""
    return without_columns(load_table(spark, data_dir, "curated_orders"), excluded)


EXCLUDE_COLUMNS_SQL = "SELECT * EXCLUDE (amount) FROM curated_orders"


def analyst_orders_view(
    spark: SparkSession, data_dir: str, excluded: tuple[str, ...] = SENSITIVE_COLUMNS
) -> DataFrame:
    """Create a named view of the curated orders that omits the amount, without copying data."""
    lake = Lake.scratch(spark)
    create_restricted_view(
        lake.analyst_view, _register_curated_orders(lake, data_dir), excluded
    )
    return lake.analyst_view.read()


ANALYST_ORDERS_VIEW_SQL = EXCLUDE_COLUMNS_SQL


def _register_curated_orders(lake: Lake, data_dir: str) -> CatalogEntry:
    register_table(lake.curated.entry, data_dir, "curated_orders")
    return lake.curated.entry


def run_governed_reports(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run both daily SQL reports as each role and store the results of authorized queries."""
    lake = Lake.scratch(spark)
    roles = grants.DEFAULT_ROLES
    orders = _register_curated_orders(lake, data_dir)

    def run_report(role: str, report: str, query: str) -> DataFrame:
        try:
            status, report_df = "ok", run_query_as_role(
                role, query, orders, lake.result_folder(role), roles
            )
        except AccessDenied:
            null_row_df = create_inline_table(
                spark, [{}], "key string, orders bigint, measure double"
            )
            status, report_df = "denied", null_row_df
        group_key, *metrics = report_df.columns
        return report_df.select(
            lit(role), lit(report), group_key, lit(status), *metrics
        )

    queries = report_statements(day).items()
    results = (
        run_report(role.grantee, name, query)
        for role in roles
        for name, query in queries
    )
    return reduce(
        DataFrame.union, results, create_inline_table(spark, [], _REPORT_SCHEMA)
    )


RUN_GOVERNED_REPORTS_SQL = f"""
    SELECT 'owner' AS role_name, 'revenue_by_category' AS report, category AS group_value,
           'ok' AS status, orders, revenue AS measure
    FROM ({REVENUE_BY_CATEGORY_SQL})
    UNION ALL
    SELECT 'analyst', 'revenue_by_category', NULL, 'denied', NULL, NULL
    UNION ALL
    SELECT unnest(['owner', 'analyst']), 'orders_by_country', country, 'ok', orders, avg_items
    FROM ({ORDERS_BY_COUNTRY_SQL})"""


def governed_order_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated orders visible to each grantee under column, row and cell grants."""
    grants_df = load_table(spark, data_dir, "access_grants")
    return grants.visible_orders(
        load_table(spark, data_dir, "curated_orders"), grants_df
    )


_COLUMN_VISIBILITY_FLAGS = ", ".join(
    f"bool_or(list_contains(excluded_columns, '{name}') IS NOT TRUE) AS sees_{name}"
    for name in sql.FIELD_NAMES
)
_MASKED_COLUMNS = ", ".join(
    f"if(sees_{name}, {name}, NULL) AS {name}" for name in sql.FIELD_NAMES
)
_GRANTED_ROWS = f"""(
    SELECT grantee, row_id, {sql.FIELDS}, {_COLUMN_VISIBILITY_FLAGS}
    FROM (SELECT *, row_number() OVER () AS row_id FROM curated_orders)
    JOIN access_grants ON countries IS NULL OR list_contains(countries, country)
    WHERE permission = 'SELECT' GROUP BY ALL)"""

GOVERNED_ORDER_VIEWS_SQL = f"SELECT grantee, {_MASKED_COLUMNS} FROM {_GRANTED_ROWS}"


def reports_by_grant(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute both daily reports under each grantee's column, row and cell grants."""
    grants_df = load_table(spark, data_dir, "access_grants")
    return overviews.reports_by_grantee(
        load_table(spark, data_dir, "curated_orders"), grants_df, day
    )


def _report_by_grant_sql(
    report: str, group_key: str, measure_column: str, measure_sql: str
) -> str:
    access_condition = " AND ".join(
        f"bool_or(permission = 'SELECT' AND list_contains(excluded_columns, '{name}') IS NOT TRUE)"
        for name in (group_key, measure_column)
    )
    allowed_grantees = f"(SELECT grantee FROM access_grants GROUP BY grantee HAVING {access_condition})"
    return f"""
        SELECT grantee AS role_name, '{report}' AS report, {group_key} AS group_value, 'ok' AS status,
               count(*) AS orders, {measure_sql} AS measure
        FROM seen SEMI JOIN {allowed_grantees} USING (grantee) GROUP BY grantee, {group_key}
        UNION ALL
        SELECT DISTINCT grantee, '{report}', NULL, 'denied', NULL, NULL
        FROM access_grants ANTI JOIN {allowed_grantees} USING (grantee)"""


REPORTS_BY_GRANT_SQL = f"""
    WITH seen AS (
        SELECT grantee, {_MASKED_COLUMNS} FROM {_GRANTED_ROWS} AS covered
        WHERE {sql.day_of("covered.event_time")} = '{REPORT_DAY}')
    {_report_by_grant_sql("revenue_by_category", "category", "amount", sql.REVENUE)}
    UNION ALL
    {_report_by_grant_sql("orders_by_country", "country", "quantity", sql.AVERAGE_ITEMS)}"""


def hidden_amount_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the masked amounts each grantee can derive from quantity and unit price."""
    grants_df = load_table(spark, data_dir, "access_grants")
    return grants.amount_leaks(load_table(spark, data_dir, "curated_orders"), grants_df)


HIDDEN_AMOUNT_LEAK_AUDIT_SQL = f"""
    WITH covered AS (
        SELECT *, NOT sees_amount AND sees_quantity AND sees_unit_price
                      AND quantity * unit_price IS NOT NULL AS exposed,
               exposed AND abs({sql.exact("amount")} - quantity * {sql.exact("unit_price")}) < 0.005
                   AS leaks
        FROM {_GRANTED_ROWS})
    SELECT grantee, count(row_id) AS visible_rows,
           count(*) FILTER (NOT sees_amount) AS hidden_amounts,
           count(*) FILTER (exposed) AS derivable, count(*) FILTER (leaks) AS leaked,
           coalesce(round(sum({sql.exact("amount")}) FILTER (leaks), 2), 0)::DOUBLE
               AS leaked_revenue
    FROM (SELECT DISTINCT grantee FROM access_grants) LEFT JOIN covered USING (grantee)
    GROUP BY ALL"""


def browse_catalog_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables, columns and partitions that each grantee is authorized to see."""
    table = create_lake_with_orders(spark, data_dir).curated.entry
    return overviews.catalog_by_grantee(
        table, load_table(spark, data_dir, "access_grants")
    )


BROWSE_CATALOG_BY_ROLE_SQL = """
    WITH visible AS (
        SELECT DISTINCT grantee, column_name,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type
        FROM access_grants JOIN (DESCRIBE curated_orders)
            ON list_contains(excluded_columns, column_name) IS NOT TRUE
        WHERE permission = 'SELECT'),
    items AS (
        SELECT grantee, 'columns' AS statement, column_name AS item, data_type FROM visible
        UNION SELECT grantee, 'tables', 'curated', NULL FROM access_grants
        UNION SELECT grantee, 'partitions',
            unnest((SELECT list(DISTINCT format('year={}/month={}/day={}', year, month, day))
                    FROM curated_orders)), NULL
        FROM visible WHERE column_name IN ('year', 'month', 'day')
        GROUP BY grantee HAVING count(*) = 3),
    verdicts AS (
        SELECT grantee, unnest(['tables', 'columns', 'partitions']) AS statement,
               bool_or(permission = 'DESCRIBE') AND unnest([true, count(column_name) > 0,
                   list_has_all(list(column_name), ['year', 'month', 'day'])]) AS ok
        FROM access_grants LEFT JOIN visible USING (grantee) GROUP BY grantee)
    SELECT items.*, 'ok' AS status FROM items JOIN verdicts USING (grantee, statement) WHERE ok
    UNION ALL
    SELECT grantee, statement, NULL, NULL, 'denied' FROM verdicts WHERE NOT ok"""
