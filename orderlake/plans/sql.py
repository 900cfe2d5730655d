"""SQL fragments for the DuckDB reference queries that define the plans' expected results.

They share no code with the Spark jobs, so the two implementations validate each other.
"""

FIELDS = (
    "order_id, event_time, customer_id, category, quantity, unit_price, amount, "
    "currency, country, payment_method"
)
FIELD_NAMES = FIELDS.split(", ")
COLUMNS = f"{FIELDS}, year, month, day"
DEDUP_SORT_ORDER = (
    "event_time, amount, category, country, currency, customer_id, payment_method, "
    "quantity, unit_price"
)

VIOLATION_CONDITIONS = {
    "amount_not_negative": "(amount >= 0) IS NOT TRUE",
    "category_known": (
        "(category IN ('electronics', 'books', 'grocery', 'clothing', 'home')) IS NOT TRUE"
    ),
    "quantity_positive": "(quantity > 0) IS NOT TRUE",
}
VIOLATION_COUNTS = {
    "order_id_complete": "count(*) - count(order_id)",
    "order_id_unique": "count(order_id) - count(DISTINCT order_id)",
    "event_time_complete": "count(*) - count(event_time)",
    **{
        rule: f"count(*) FILTER ({condition})"
        for rule, condition in VIOLATION_CONDITIONS.items()
    },
    "has_rows": "(count(*) = 0)::BIGINT",
}
FAILURE_REASON = """CASE
    WHEN violations = 0 THEN NULL
    WHEN rule = 'order_id_complete' THEN 'order_id must not be null'
    WHEN rule = 'order_id_unique' THEN 'order_id must not repeat'
    WHEN rule = 'event_time_complete' THEN 'event_time must not be null'
    WHEN rule = 'amount_not_negative' THEN 'amount must be >= 0'
    WHEN rule = 'quantity_positive' THEN 'quantity must be > 0'
    WHEN rule = 'has_rows' THEN 'the row count must be > 0'
    ELSE 'category must be one of [electronics, books, grocery, clothing, home]'
    END || ' (violations: ' || violations || ')'"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'


def parse_timestamp(expr: str) -> str:
    """Parse an ISO-8601 string as a timestamp, or null if it is invalid."""
    trimmed = f"trim({expr}, ' ')"
    return rf"""CASE
        WHEN NOT regexp_full_match({trimmed}, '{_TIMESTAMP_PATTERN}') OR {trimmed} LIKE '0000%' THEN NULL
        WHEN regexp_matches({trimmed}, '(Z|[+-]\d\d:\d\d)$') THEN try_cast({trimmed} AS TIMESTAMPTZ)
        ELSE try_cast({trimmed} AS TIMESTAMP) AT TIME ZONE 'UTC' END"""


def number(expr: str) -> str:
    """Parse a finite decimal number as a double, or null if it is invalid."""
    trimmed = f"trim({expr}::VARCHAR, ' ')"
    value = f"try_cast({trimmed} AS DOUBLE)"
    return f"if(regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def day_of(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def month_of(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its UTC month."""
    return f"date_trunc('month', {day_of(timestamp)})::DATE"


def hour_of(timestamp: str) -> str:
    """Truncate a timestamp to its UTC hour."""
    return f"date_trunc('hour', {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"


def exact(expr: str) -> str:
    """Cast a double to a decimal to avoid floating-point error in sums."""
    return f"({expr})::DECIMAL(24, 8)"


def round_to_cents(decimal: str) -> str:
    """Round a decimal to two places and cast it to a double."""
    return f"round({decimal}, 2)::DOUBLE"


REVENUE = round_to_cents(f"sum({exact('amount')})")
AVERAGE_ITEMS = (
    "sign(sum(quantity)) * ((200 * abs(sum(quantity)) + count(quantity)) // (2 * count(quantity)))"
    " / 100"
)


def strip_json_strings(json_text: str) -> str:
    """Replace every string literal in JSON text with an empty string."""
    return f"""regexp_replace({json_text}, '{_JSON_STRING_PATTERN}', '""', 'g')"""


def is_strict_json(expr: str) -> str:
    """Check for valid JSON, rejecting the trailing commas, NaN and Infinity that DuckDB accepts."""
    lenient_pattern = r"(?i),\s*[}\]]|nan|inf"
    has_lenient_syntax = (
        f"regexp_matches({strip_json_strings(expr)}, '{lenient_pattern}')"
    )
    return f"(json_valid({expr}) AND NOT {has_lenient_syntax})"


IS_JSON_OBJECT = (
    rf"({is_strict_json('payload')} AND regexp_matches(payload, '^\s*\{{'))"
)
JSON_OBJECT_RECORDS = f"""(
    SELECT record_id, arrived_at, CASE WHEN {IS_JSON_OBJECT} THEN payload END AS payload
    FROM delivery_records WHERE {IS_JSON_OBJECT})"""


def delivered_events(*extra_fields: str) -> str:
    """Extract the order fields and any extra fields from well-formed payloads as strings."""
    names = (*FIELD_NAMES, *extra_fields)
    fields = ", ".join(f"payload ->> '$.{name}' AS {name}" for name in names)
    return f"(SELECT {fields} FROM {JSON_OBJECT_RECORDS})"


def with_parsed_event_time(events: str) -> str:
    """Parse the ``event_time`` column as a timestamp."""
    return f"(SELECT * REPLACE ({parse_timestamp('event_time')} AS event_time) FROM {events})"


def keyed(events: str) -> str:
    """Filter to events with a non-null ``order_id`` and a valid ``event_time``."""
    return f"(FROM {with_parsed_event_time(events)} WHERE order_id IS NOT NULL AND event_time IS NOT NULL)"


def with_numeric_casts(events: str) -> str:
    """Cast ``quantity``, ``unit_price`` and ``amount`` to their numeric types."""
    return f"""(
        SELECT * REPLACE (
            try_cast(trunc({number("quantity")}) AS INTEGER) AS quantity,
            {number("unit_price")} AS unit_price,
            {number("amount")} AS amount)
        FROM {events})"""


def with_normalized_category(events: str) -> str:
    """Trim and lowercase the ``category`` column."""
    return f"(SELECT * REPLACE (lower(trim(category, ' ')) AS category) FROM {events})"


def with_clean_values(events: str) -> str:
    """Cast the numeric columns and normalize the category."""
    return with_normalized_category(with_numeric_casts(events))


def date_parts(timestamp: str) -> str:
    """Build select expressions for the UTC year, month and day of a timestamp."""
    parts = ("year", "month", "day")
    return ", ".join(
        f"{part}({day_of(timestamp)})::INTEGER AS {part}" for part in parts
    )


def earliest(relation: str, keys: str = "order_id", then: str = "") -> str:
    """Deduplicate to the earliest row per key, with ``then`` as the final tie-breakers."""
    sort_order = f"{DEDUP_SORT_ORDER}, {then}" if then else DEDUP_SORT_ORDER
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {sort_order}) = 1)"


def curated(events: str, keys: str = "order_id", then: str = "") -> str:
    """Derive the expected curated orders from raw events."""
    orders = earliest(with_clean_values(keyed(events)), keys, then)
    return f"(SELECT *, {date_parts('event_time')} FROM {orders})"


def passes_quality_gate(orders: str) -> str:
    """Check whether the orders pass the quality gate."""
    return f"(SELECT {' + '.join(VIOLATION_COUNTS.values())} = 0 FROM {orders})"


def apply_quality_gate(orders: str) -> str:
    """Select all orders if they pass the quality gate, and no rows otherwise."""
    return f"(WITH checked AS {orders} FROM checked WHERE {passes_quality_gate('checked')})"


def rule_outcomes(relation: str, *rules: str) -> str:
    """Evaluate the named rules, or all seven if none are given."""
    counts_query = " UNION ALL ".join(
        f"SELECT '{rule}', count(*), {VIOLATION_COUNTS[rule]} FROM checked"
        for rule in rules or VIOLATION_COUNTS
    )
    return f"""(
        WITH checked AS (FROM {relation})
        SELECT rule, if(violations = 0, 'Passed', 'Failed') AS outcome, rows_checked, violations
        FROM ({counts_query}) AS tallies(rule, rows_checked, violations))"""


def failed_rule_names(aggregate: str = "") -> str:
    """List the value rules violated by a row, or by a group if ``aggregate`` is given."""
    names = (
        f"if({aggregate}({condition}), '{rule}', NULL)"
        for rule, condition in VIOLATION_CONDITIONS.items()
    )
    return f"concat_ws(',', {', '.join(names)})"
