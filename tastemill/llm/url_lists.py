"""Evaluate web captures against URL blocklists and allowlists as of their fetch time.

Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.dates import utc_date
from tastemill.plans.joins import lookup
from tastemill.plans.scratch import materialize

# Group 1 is the host, without scheme, user info or port. Group 2 is the path, without the query.
URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/\\?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]+\]|[^\s/\\?#:@\[\]]++)(?::[0-9]*)?(?:([/\\][^?#]*)|[?#]|\s*$)"
)

RULE_COLUMNS = ["host", "path", "list_name", "effect"]
VERDICT_COLUMNS = [
    "host",
    "blocked",
    "list_name",
    "rule",
    "valid_from",
    "valid_to",
    "n_active",
]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log of list entries into validity intervals for each rule (SCD Type 2).

    An entry has ``list_name``, ``effect`` (``block`` or ``allow``), ``pattern`` (a domain with an
    optional path), ``action`` (``add`` or ``remove``) and ``dated``, its effective date in UTC.

    Returns ``host``, ``path``, ``list_name``, ``effect``, ``valid_from`` and ``valid_to``, which is
    exclusive and null while the rule is active. Adding a listed rule or removing an unlisted one is
    a no-op; if both actions occur on one day, ``add`` takes precedence. Entries with a missing or
    invalid date, effect, action or pattern are dropped. A null list name is treated as its own list.
    """
    host, path = _host_and_path(F.col("pattern"))
    changes = entries.select(
        F.regexp_replace(host, r"^\*?\.", "").alias("host"),
        path.alias("path"),
        "list_name",
        "effect",
        "action",
        F.col("dated").try_cast("date").alias("valid_from"),
    ).filter(
        "host <> '' AND valid_from IS NOT NULL"
        " AND effect IN ('block', 'allow') AND action IN ('add', 'remove')"
    )
    # Deduplicate to one row per rule and day, so repeated entries cannot inflate the window.
    daily_states = changes.groupBy(*RULE_COLUMNS, "valid_from").agg(
        F.expr("bool_or(action = 'add') AS listed")
    )
    rule_window = Window.partitionBy(*RULE_COLUMNS).orderBy("valid_from")
    transitions = daily_states.withColumn(
        "was", F.lag("listed", 1, False).over(rule_window)
    ).filter("listed <> was")
    intervals = transitions.withColumn(
        "valid_to", F.lead("valid_from").over(rule_window)
    )
    return intervals.filter("listed").select(*RULE_COLUMNS, "valid_from", "valid_to")


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture (``url``, ``fetched_at``) against the entries active at that time.

    A rule matches its host and all subdomains, and its path and all subpaths, on label and segment
    boundaries. Matching active rules are prioritised by longest host, then longest path, then block
    over allow. Remaining ties go to the list name that sorts last.

    Returns every row with ``host``, ``blocked``, the selected rule's ``list_name``, ``rule``,
    ``valid_from`` and ``valid_to``, and ``n_active``, the number of matching active rules. Existing
    columns with those names are replaced. A capture without a timestamp or a parseable URL matches
    no rule and is not blocked; an unparseable URL has a null ``host``. Duplicates are preserved.
    """
    intervals = materialize(validity_intervals(entries))
    max_host_depth, max_path_depth = intervals.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))
    ).first()

    # Truncating URLs to the maximum rule depth preserves matches and leaves few join keys per site.
    host, path = _host_and_path(F.col("url"))
    keyed_captures = captures.select(
        F.struct(captures.drop(*VERDICT_COLUMNS)["*"]).alias("capture"),
        F.xxhash64("url", "fetched_at").alias("draw"),
        host.alias("full_host"),
        F.substring_index(host, ".", -(max_host_depth or 1)).alias("site"),
        F.substring_index(path, "/", max_path_depth or 1).alias("section"),
        utc_date(F.col("fetched_at").try_cast("timestamp")).alias("day"),
    )
    join_keys = ["site", "section", "day"]
    key_counts = materialize(
        keyed_captures.groupBy(*join_keys).agg(F.count("*").alias("n_captures"))
    )
    verdicts = materialize(_join_as_of(key_counts, intervals))
    return lookup(
        keyed_captures, verdicts, join_keys, "left", demand="n_captures"
    ).select(
        "capture.*",
        F.nullif("full_host", F.lit("")).alias("host"),
        F.coalesce("verdict.blocked", F.lit(False)).alias("blocked"),
        *(
            f"verdict.{name}"
            for name in ("list_name", "rule", "valid_from", "valid_to")
        ),
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
    )


def _join_as_of(key_counts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each (site, section, day) to its active rules and select the highest-priority one."""
    hosts = F.expr(
        "transform(split(site, '[.]'), (_, n) -> substring_index(site, '.', -n - 1))"
    )
    paths = F.expr(
        "transform(split(section, '/'), (_, n) -> substring_index(section, '/', n + 1))"
    )
    candidates = key_counts.withColumn("host", F.explode(hosts)).withColumn(
        "path", F.explode(paths)
    )
    matched_rules = intervals.join(
        candidates.groupBy("host", "path").count(), ["host", "path"]
    )
    matches = lookup(
        candidates, materialize(matched_rules), ["host", "path"], demand="count"
    )
    active_matches = matches.filter(
        "day >= valid_from AND (valid_to IS NULL OR day < valid_to)"
    )
    verdict = F.struct(
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        (F.col("effect") == "block").alias("blocked"),
        "list_name",
        F.concat("host", "path").alias("rule"),
        "valid_from",
        "valid_to",
    )
    return active_matches.groupBy(*key_counts.columns).agg(
        F.max(verdict).alias("verdict"), F.count("*").alias("n_active")
    )


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercase host (no trailing dot) and path (no repeated or trailing slashes)."""
    host = F.lower(F.regexp_extract(url, URL_PATTERN, 1))
    path = F.regexp_replace(F.regexp_extract(url, URL_PATTERN, 2), r"[/\\]+", "/")
    return F.rtrim(host, F.lit(".")), F.rtrim(path, F.lit("/ \t\r\n"))
