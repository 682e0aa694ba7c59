"""Point-in-time filtering of captures against blocklists and allowlists, as of each fetch date.

A list is a change log of entries: ``list_name``, ``pattern``, ``action`` (``block``, ``allow`` or
``remove``), a ``listed_on`` date and an optional ``expires_on`` date. A pattern is a host with an
optional path, such as ``example.org/forum``, and also matches subdomains and subpaths. Matching
ignores the scheme, port and query, and hosts are case-insensitive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    isnotnull,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    trunc,
)

from waitmart.functions.periods import to_utc_date
from waitmart.llm.documents import unpack_rows
from waitmart.llm.expressions import let
from waitmart.operators.joins import join_groups
from waitmart.sources.scratch import checkpointed

# In ascending priority, for breaking ties between same-day entries or equally specific patterns.
ACTIONS = ("remove", "allow", "block")
_HOST_AND_PATH_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*+([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each ``block`` or ``allow`` with its half-open [``valid_from``, ``valid_to``) range.

    An entry is valid until it expires or a later entry for the same list and pattern supersedes it;
    ``valid_to`` is null if neither happens. Same-day entries are deduplicated by highest action
    priority, then latest expiry. Entries without a host, a known action or a date are ignored, and
    a null ``list_name`` is treated as its own list.
    """
    expiry = col("expires_on") if "expires_on" in entries.columns else lit(None)
    precedence = struct(
        _action_priority().alias("strength"),
        expiry.isNull().alias("lasting"),
        expiry.cast("date").alias("expires_on"),
        "action",
    )
    daily = (
        entries.filter(
            (_action_priority() > 0)
            & (_extract_host("pattern") != "")
            & isnotnull("listed_on")
        )
        .groupBy(
            "list_name",
            concat(_extract_host("pattern"), _extract_path("pattern")).alias("pattern"),
            col("listed_on").cast("date").alias("valid_from"),
        )
        .agg(F.max(precedence).alias("entry"))
    )
    # Pre-aggregate so that a window partition has one row per month, even for a hot pattern.
    monthly = daily.groupBy("list_name", "pattern", trunc("valid_from", "month")).agg(
        sort_array(collect_list(struct("valid_from", "entry"))).alias("days")
    )
    first_day = col("days")[0].valid_from
    history_window = Window.partitionBy("list_name", "pattern").orderBy(first_day)
    next_valid_from = coalesce(get("days", col("place") + 1).valid_from, "later")
    intervals = (
        monthly.withColumn("later", lead(first_day).over(history_window))
        .select("*", posexplode("days").alias("place", "day"))
        .select(
            "list_name",
            "pattern",
            "day.entry.action",
            "day.valid_from",
            least(next_valid_from, "day.entry.expires_on").alias("valid_to"),
        )
    )
    return intervals.filter(
        "action <> 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def with_block_status(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matching entry to each capture, using ``url`` and ``fetched_at``.

    Among entries active on the fetch date (UTC), the longest host wins, then the longest path. Ties
    go to ``block``, then to the list that sorts first. The winning entry is added as ``list_name``,
    ``pattern``, ``action``, ``valid_from`` and ``valid_to``. Captures with no match, host or fetch
    time get nulls in these columns and are not blocked. URLs may be of any length. All rows and
    columns are preserved, except that added columns overwrite existing ones of the same name.
    """
    intervals = checkpointed(build_validity_intervals(entries))
    keyed_captures = captures.select(
        struct("*").alias("row"),
        coalesce(_extract_host("url"), lit("")).alias("host"),
        coalesce(_extract_path("url"), lit("")).alias("path"),
        _fetch_date(captures).alias("day"),
    )
    join_keys = ["host", "path", "day"]
    capture_counts = checkpointed(
        keyed_captures.groupBy(*join_keys).agg(F.count("*").alias("group_size"))
    )
    candidates = capture_counts.select(
        *join_keys, explode(_candidate_patterns(intervals)).alias("pattern")
    )
    lookup_keys = candidates.groupBy("pattern", "day").agg(
        F.count("*").alias("group_size")
    )
    active_entries = checkpointed(
        _join_entries_as_of(checkpointed(lookup_keys), intervals)
    )

    specificity = struct(length(substring_index("pattern", "/", 1)), length("pattern"))
    best_matches = (
        join_groups(
            candidates, active_entries, ["pattern", "day"], struct("host", "path")
        )
        .groupBy(*join_keys)
        .agg(max_by("entry", specificity).alias("entry"))
    )
    entry_lookup = checkpointed(capture_counts.join(best_matches, join_keys, "left"))
    enriched = join_groups(
        keyed_captures, entry_lookup, join_keys, col("row").cast("string"), "left"
    )
    blocked = col("entry.action").eqNullSafe("block").alias("blocked")
    return unpack_rows(
        enriched.select("row", struct(blocked, "entry.*").alias("added"))
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that ``with_block_status`` marks as blocked, keeping only the input columns."""
    packed = captures.select("url", "fetched_at", struct("*").alias("capture"))
    return with_block_status(packed, entries).filter("NOT blocked").select("capture.*")


def _join_entries_as_of(lookup_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each ``pattern`` and ``day`` to the highest-priority ``entry`` active that day.

    Intervals are exploded to the requested months they overlap and joined on pattern and month.
    Both sides have at most one row per day and list, so even a hot pattern joins in small buckets.
    """
    keys_with_month = lookup_keys.withColumn("month", trunc("day", "month"))
    months = keys_with_month.groupBy("pattern").agg(
        collect_set("month").alias("months")
    )

    def overlaps(first_day: Column, last_day: Column) -> Column:
        return (last_day >= col("valid_from")) & coalesce(
            first_day < col("valid_to"), lit(True)
        )

    overlapping_months = F.filter(
        "months", lambda month: overlaps(month, F.last_day(month))
    )
    monthly_intervals = intervals.join(months, "pattern").withColumn(
        "month", explode(overlapping_months)
    )
    active = keys_with_month.join(monthly_intervals, ["pattern", "month"]).filter(
        overlaps(col("day"), col("day"))
    )
    entry = struct("list_name", "pattern", "action", "valid_from", "valid_to")
    precedence = struct(-_action_priority(), "list_name")
    return active.groupBy("pattern", "day", "group_size").agg(
        min_by(entry, precedence).alias("entry")
    )


def _candidate_patterns(intervals: DataFrame) -> Column:
    """Generate the patterns that match ``host`` and ``path``, up to the maximum listed depths."""
    label_count = regexp_count(substring_index("pattern", "/", 1), lit(r"\.")) + 1
    path_depth = regexp_count("pattern", lit("/"))
    max_labels, max_depth = intervals.agg(F.max(label_count), F.max(path_depth)).first()

    def build_affixes(
        column: str, separator: str, max_parts: int, direction: int
    ) -> Column:
        num_parts = least(
            regexp_count(column, lit(f"[{separator}]")) + 1, lit(max_parts)
        )
        return transform(
            sequence(lit(1), num_parts),
            lambda count: call_function(
                "substring_index", col(column), lit(separator), direction * count
            ),
        )

    domains = build_affixes("host", ".", max_labels or 1, -1)
    return let(
        build_affixes("path", "/", (max_depth or 0) + 1, 1),
        lambda path_prefixes: flatten(
            transform(
                domains,
                lambda domain: transform(
                    path_prefixes, lambda prefix: concat(domain, prefix)
                ),
            )
        ),
    )


def _extract_host(url: str) -> Column:
    return btrim(lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), lit("."))


def _extract_path(url: str) -> Column:
    """Extract the URL path, removing duplicate and trailing slashes."""
    return regexp_replace(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), "/(?=/|$)", ""
    )


def _fetch_date(captures: DataFrame) -> Column:
    is_timestamp = captures.select("fetched_at").dtypes[0][1] == "timestamp"
    return (
        to_utc_date("fetched_at")
        if is_timestamp
        else col("fetched_at").try_cast("date")
    )


def _action_priority() -> Column:
    return array_position(lit(list(ACTIONS)), col("action"))
