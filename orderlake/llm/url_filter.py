"""URL filtering by allow and block rules, using a sort-merge range join in the DataFrame API.

A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on its host or any subdomain
whose path starts with the rule's path. With the host's labels reversed, both checks are prefix
matches, and keys sharing a prefix form an interval in sort order. One sweep finds the rule hosts
that match each URL's host; a second finds the matching rule paths for each of those hosts.

Neither side is broadcast, so there is no limit on the number of rules, even for a single host.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    last,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    split,
    stack,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from orderlake.llm.tables import Ranges, stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sentinel bytes that sort after all others and never occur in UTF-8.
_END_OF_KEY, _END_OF_INTERVAL = b"\xfe", b"\xff"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The longest matching rule takes precedence. Ties go to the longer host, then to ``block``. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks
    ``://`` has an empty host and path. A rule with a null path matches any path. Rules with no host
    or an unknown verdict are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rules = stage(_normalize_rules(rules), "url-rules")
    urls = stage(_parse_urls(pages), "urls")

    rule_hosts = rules.select(
        col("host_key").alias("key"), col("host_key").alias("found")
    )
    by_host = prefix_join(
        urls.withColumn("key", _reverse_host(col("host"))), rule_hosts.distinct()
    )
    by_host = stage(by_host, "urls-by-host")

    host_matches = by_host.filter(col("found").isNotNull())
    by_path = prefix_join(
        host_matches.withColumn("key", concat_ws("?", "found", "path")).drop("found"),
        rules.select(concat_ws("?", "host_key", "path").alias("key"), "found"),
    )
    best_matches = by_path.groupBy(*urls.columns).agg(F.max("found").alias("best"))
    unmatched = by_host.filter(col("found").isNull()).drop("found")
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    all_urls = best_matches.unionByName(unmatched, allowMissingColumns=True)
    return all_urls.select("page_id", "host", "path", "best.rule", verdict)


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Left-join each point to the ``found`` value of every prefix that its ``key`` starts with.

    Prefix keys must be unique. Points need a numeric ``row``, which salts equal keys across tasks.

    Each range partition is swept independently, with a copy of the intervals that overlap it.
    Intervals nest, so the open ones form a stack: a running sum gives its depth, an interval start
    writes the slot at that depth, and a point reads all slots up to the depth.
    """
    key = col("key").cast("binary")
    salt = unhex(F.hex(xxhash64("row")))
    payload_columns = [name for name in points.columns if name != "key"]
    point_events = points.select(
        concat(key, lit(_END_OF_KEY), salt).alias("at"),
        lit(0).alias("step"),
        struct(*payload_columns).alias("point"),
    )
    intervals = prefixes.select(
        key.alias("low"), concat(key, lit(_END_OF_INTERVAL)).alias("high"), "found"
    )
    ranges = Ranges.over(point_events.select("at").union(intervals.select("low")))
    overlapping_ranges = sequence(
        ranges.index_of(col("low")), ranges.index_of(col("high"))
    )
    interval_events = intervals.withColumn("range", explode(overlapping_ranges)).select(
        "range",
        "found",
        stack(lit(2), "low", lit(1), "high", lit(-1)).alias("at", "step"),
    )
    events = point_events.withColumn("range", ranges.index_of(col("at"))).unionByName(
        interval_events, allowMissingColumns=True
    )

    running_window = Window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = col("depth")
    is_point = col("step") == 0
    lowest_slot = when(is_point, least(depth, lit(1))).otherwise(depth)
    slot_value = last("found", ignorenulls=True).over(
        running_window.partitionBy("range", "slot")
    )
    return (
        events.withColumn(
            "depth", F.sum("step").over(running_window.partitionBy("range"))
        )
        .filter(col("step") >= 0)
        .withColumn("slot", explode(sequence(lowest_slot, depth)))
        .withColumn("found", slot_value)
        .filter(is_point)
        .select("point.*", "found")
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    return pages.select(
        monotonically_increasing_id().alias("row"),
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path into a ``found`` struct that sorts by precedence."""
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    merged = valid_rules.groupBy(
        _lower_ascii(col("host")).alias("host"), coalesce("path", lit("")).alias("path")
    ).agg(F.max("verdict").alias("verdict"))
    rule = concat("host", "path")
    rule_struct = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return merged.select(
        _reverse_host(col("host")).alias("host_key"), "path", rule_struct.alias("found")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host(host: Column) -> Column:
    """Reverse a host's labels, so ``www.example.com`` becomes ``com.example.www.``.

    The trailing dot prevents a prefix from matching part of a label.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
