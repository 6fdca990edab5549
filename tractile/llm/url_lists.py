"""Judging web captures by the block and allow lists as they stood when each capture was fetched.

Domains change hands, so today's list is wrong about last year's pages. Lists are therefore kept as
dated changes, which become validity intervals, and captures are joined to them as of their fetch time.
Everything runs as built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    regexp_replace,
    split,
    struct,
    unix_micros,
)

from tractile.llm.web import extract_host, extract_path_segments
from tractile.operators.ranking import with_preceding_total
from tractile.operators.skew import LookupTable
from tractile.workspace import materialize_with_metrics

# Of several changes to one entry at the same instant, the later action in this list holds.
ACTIONS = ("remove", "allow", "block")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name``, ``pattern``, ``action``, ``valid_from`` and the exclusive ``valid_to``, which is null if open.

    A change has a ``list_name``, a ``pattern`` (a domain, perhaps with a path), an ``action`` ('block',
    'allow' or 'remove'), its ``effective_at`` and an optional ``expires_at``. It holds until it expires or the
    same list changes the same pattern again. An undated change has always held, and a null list
    name is the list ''. Changes without a domain or a known action are ignored, and repeated ones count once.
    """
    pattern = regexp_replace("pattern", r"^\s*\*\.", "")
    changes = changes.filter(
        (extract_host(pattern) != "") & col("action").isin(*ACTIONS)
    ).select(
        expr("coalesce(list_name, '') AS list_name"),
        _build_pattern(
            array(extract_host(pattern)), extract_path_segments(pattern)
        ).alias("pattern"),
        expr("coalesce(effective_at, TIMESTAMP '1900-01-01 00:00:00Z') AS valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")),
            isnull("expires_at"),
            "expires_at",
            "action",
        ).alias("change"),
    )
    changes = changes.groupBy("list_name", "pattern", "valid_from").agg(
        F.max("change").alias("change")
    )
    newest_first = changes.withColumn("age", -unix_micros("valid_from"))
    intervals = with_preceding_total(
        newest_first, ["list_name", "pattern"], ["age"], carry="valid_from"
    ).selectExpr(
        "list_name",
        "pattern",
        "change.action",
        "valid_from",
        "least(previous, change.expires_at) AS valid_to",
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def _explode_url_patterns(
    captures: DataFrame, most_labels: int, most_segments: int
) -> DataFrame:
    """Each capture with every ``pattern`` that would cover it, as deep as any list goes, and its ``depth``."""
    url = col("capture.url")
    parts = captures.select(
        "capture",
        split(extract_host(url), r"\.").alias("labels"),
        extract_path_segments(url).alias("segments"),
    )
    parts = parts.selectExpr(
        "*",
        f"explode_outer(sequence(1, least(size(labels), {most_labels}))) AS n_labels",
    )
    parts = parts.selectExpr(
        "*",
        f"explode_outer(sequence(0, least(size(segments), {most_segments}))) AS n_segments",
    )
    pattern = _build_pattern(
        expr("slice(labels, -n_labels, n_labels)"),
        expr("slice(segments, 1, n_segments)"),
    )
    return parts.select(
        "capture",
        pattern.alias("pattern"),
        struct("n_labels", "n_segments").alias("depth"),
    )


def _join_active_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """The as-of join: each ``capture`` with the ``entry`` of every list and pattern that covered it at its fetch.

    Captures and interval starts are merged into one timeline per entry, on which each capture takes the
    last interval before it. Timelines are cut into even ranges, so neither a host with a third of all
    captures nor an entry with a long history burdens one task.
    """
    intervals, deepest = materialize_with_metrics(
        intervals,
        most_labels=expr(
            "coalesce(max(regexp_count(substring_index(pattern, '/', 1), '[.]')), 0) + 1"
        ),
        most_segments=expr("coalesce(max(regexp_count(pattern, '/')), 0)"),
    )
    listed = LookupTable(
        intervals.select("pattern", "list_name").distinct(), ["pattern"]
    )
    probes = listed.join(
        _explode_url_patterns(
            captures.filter("capture.fetched_at IS NOT NULL"), **deepest
        )
    )
    probes = probes.selectExpr("*", "capture.fetched_at AS at", "true AS is_capture")
    starts = intervals.selectExpr(
        "pattern",
        "list_name",
        "valid_from AS at",
        "false AS is_capture",
        "struct(action, valid_from, valid_to) AS entry",
    )
    timeline = probes.unionByName(starts, allowMissingColumns=True)
    merged = with_preceding_total(
        timeline,
        ["pattern", "list_name"],
        ["at", "is_capture", "capture"],
        carry="entry",
        skip_nulls=True,
    )
    active = merged.filter(
        "is_capture AND previous IS NOT NULL AND coalesce(at < previous.valid_to, true)"
    )
    return active.selectExpr(
        "capture", "depth", "struct(list_name, pattern, previous.*) AS entry"
    )


def apply_url_lists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each capture: its ``page_id``, ``url`` and ``fetched_at``, whether it is ``kept``, and why.

    An entry of :func:`validity_intervals` covers its domain with all subdomains, and its path with all
    that lies below; case, scheme, port and query do not matter. ``n_entries`` were active at the
    fetch. The one that decides is described by ``list_name``, ``pattern``, ``action``, ``valid_from`` and
    ``valid_to``: the longest domain wins, then the longest path, then blocking, then the first list by name.

    A capture with no active entry is kept, and so is one without an address or a time. Repeated rows and
    null ids come out as they went in.
    """
    captures = captures.selectExpr("struct(page_id, url, fetched_at) AS capture")
    precedence = "struct(-depth.n_labels, -depth.n_segments, entry.action != 'block', entry.list_name)"
    decisions = (
        _join_active_entries(captures, intervals)
        .groupBy("capture")
        .agg(
            expr("bigint(size(collect_set(entry))) AS n_entries"),
            expr(f"min_by(entry, {precedence}) AS entry"),
        )
    )
    return (
        LookupTable(decisions, ["capture"])
        .join(captures, "left")
        .selectExpr(
            "capture.*",
            "NOT entry.action <=> 'block' AS kept",
            "coalesce(n_entries, 0) AS n_entries",
            "entry.*",
        )
    )
