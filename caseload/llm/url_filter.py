"""Point-in-time URL filtering against blocklists and allowlists.

Each capture is classified by the entries that were active when it was fetched, so a site that was
hijacked for a month is blocked for that month only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.frames import with_join_hint, column, unique_column_name
from caseload.llm.urls import extract_host, extract_path_segments
from caseload.runtime import get_parallelism
from caseload.sources.folders import materialise

# In ascending order of precedence, for changes to the same entry at the same timestamp.
ACTIONS = ("remove", "allow", "block")

_ENTRY_KEY_COLUMNS = ["list_name", "pattern"]


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _split_url(url: Column) -> list[Column]:
    labels = F.split(extract_host(url), r"\.")
    return [labels.alias("labels"), extract_path_segments(url).alias("segments")]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log of list entries into validity intervals.

    A change has a `list_name`, a `pattern`, an `action` from `ACTIONS`, an `effective_at` and, if
    the column exists, an `expires_at`. A pattern is a domain, optionally with a path. An entry is
    active from `valid_from` (inclusive) to `valid_to` (exclusive), which is the earlier of its next
    change and its expiry, or null if it has neither.

    For changes at the same timestamp, block overrides allow and allow overrides remove; remaining
    ties go to the later expiry. Changes are deduplicated. A change without a date, host or known
    action is ignored, and a null list name is treated as an empty string.
    """
    expiry = F.col("expires_at") if "expires_at" in changes.columns else F.lit(None)
    parsed = changes.select(
        F.coalesce(F.col("list_name").cast("string"), F.lit("")).alias("list_name"),
        *_split_url(F.col("pattern")),
        F.array_position(F.lit(list(ACTIONS)), F.col("action").cast("string")).alias(
            "precedence"
        ),
        F.col("effective_at").try_cast("timestamp").alias("valid_from"),
        expiry.try_cast("timestamp").alias("expires_at"),
    ).filter("labels IS NOT NULL AND precedence > 0 AND valid_from IS NOT NULL")
    effective_change = F.max(
        F.struct("precedence", F.isnull("expires_at"), "expires_at")
    )
    deduplicated = parsed.groupBy(
        "list_name",
        _pattern(F.col("labels"), F.col("segments")).alias("pattern"),
        F.size("labels").alias("n_labels"),
        F.size("segments").alias("n_segments"),
        "valid_from",
    ).agg(effective_change.alias("change"))
    next_change = F.lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEY_COLUMNS).orderBy("valid_from")
    )
    intervals = deduplicated.select(
        *_ENTRY_KEY_COLUMNS,
        F.element_at(
            F.lit(list(ACTIONS)), F.col("change.precedence").cast("int")
        ).alias("action"),
        "valid_from",
        F.least(next_change, "change.expires_at").alias("valid_to"),
        "n_labels",
        "n_segments",
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def _generate_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Generate all patterns that match each capture, up to `max_labels` and `max_segments`."""
    parts = captures.select("capture", *_split_url(F.col("capture.url"))).dropna()
    return (
        parts.withColumn(
            "n", F.expr(f"explode(sequence(1, least(size(labels), {max_labels})))")
        )
        .withColumn(
            "m", F.expr(f"explode(sequence(0, least(size(segments), {max_segments})))")
        )
        .select(
            "capture",
            _pattern(F.expr("slice(labels, -n, n)"), F.expr("slice(segments, 1, m)")),
        )
        .toDF("capture", "pattern")
    )


def _join_entries_as_of(
    probes: DataFrame, intervals: DataFrame, rows_per_salt: int
) -> DataFrame:
    """As-of join each probe to the entry of each list that was active at its fetch time.

    Probes and intervals are unioned and sorted by time per entry. Each probe takes the most
    recently started interval, which avoids joining it to the entry's full history. To limit skew,
    an entry with over `rows_per_salt` probes is salted, and its intervals are replicated for each
    salt value (the `lane` column).
    """
    pattern_salt_counts = probes.groupBy("pattern").agg(
        F.ceil(F.count("*") / rows_per_salt).alias("lanes")
    )
    salt_counts = materialise(
        intervals.select(*_ENTRY_KEY_COLUMNS)
        .distinct()
        .join(pattern_salt_counts, "pattern")
    )
    salted_probes = probes.join(salt_counts, "pattern").selectExpr(
        *_ENTRY_KEY_COLUMNS,
        "pmod(xxhash64(capture), lanes) AS lane",
        "capture.fetched_at AS instant",
        "capture",
    )
    entry = F.struct(
        "n_labels",
        "n_segments",
        "action",
        *_ENTRY_KEY_COLUMNS,
        "valid_from",
        "valid_to",
    )
    interval_starts = intervals.join(salt_counts, _ENTRY_KEY_COLUMNS).select(
        *_ENTRY_KEY_COLUMNS,
        F.expr("explode(sequence(0, lanes - 1))").alias("lane"),
        F.col("valid_from").alias("instant"),
        entry.alias("entry"),
    )
    as_of_window = (
        Window.partitionBy(*_ENTRY_KEY_COLUMNS, "lane")
        .orderBy("instant", F.isnull("entry"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = salted_probes.unionByName(interval_starts, allowMissingColumns=True)
    latest = timeline.withColumn(
        "entry", F.last("entry", ignorenulls=True).over(as_of_window)
    )
    return latest.dropna(subset=["capture", "entry"]).filter(
        "entry.valid_to IS NULL OR instant < entry.valid_to"
    )


def classify_captures(
    captures: DataFrame,
    changes: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add each capture's `verdict` and its matching entry from `build_validity_intervals`.

    A pattern matches its domain and all subdomains, and its path and all subpaths, on whole labels
    and segments. The active entry with the most labels takes precedence, then the one with the most
    segments; in a tie block overrides allow, and then the last list by name is reported. The verdict
    is 'blocked', 'allowed' or 'unlisted', with the entry in `list_name`, `pattern`, `valid_from`
    and `valid_to`. `kept` is false only if blocked. Existing columns with these names are replaced.

    A capture whose URL is null or has no host is 'unreadable'; one without a timestamp is 'undated'.
    Duplicate rows are preserved and each gets a verdict. If `changes` is empty, all valid captures
    are 'unlisted'. If `captures` is empty, so is the result.
    """
    spark = captures.sparkSession
    url = column(url_col).cast("string")
    fetched_at = column(time_col).try_cast("timestamp")
    capture = F.struct(url.alias("url"), fetched_at.alias("fetched_at"))

    intervals = materialise(build_validity_intervals(changes))
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    dated_captures = (
        captures.filter(fetched_at.isNotNull())
        .select(capture.alias("capture"))
        .distinct()
    )
    probes = _generate_candidate_patterns(
        dated_captures, max_labels or 1, max_segments or 0
    )
    matched = materialise(
        probes.join(intervals.select("pattern"), "pattern", "left_semi")
    )
    active_matches = _join_entries_as_of(
        matched, intervals, 1 + matched.count() // get_parallelism(spark)
    )
    best_matches = materialise(
        active_matches.groupBy("capture").agg(F.max("entry").alias("entry"))
    )

    text_bytes = "octet_length(concat(capture.url, entry.list_name, entry.pattern))"
    estimated_bytes = best_matches.agg(
        F.expr(f"coalesce(sum(128 + {text_bytes}), 0)")
    ).first()[0]
    key_col = unique_column_name(captures, "capture")
    entry_col = unique_column_name(captures, "entry")
    lookup = with_join_hint(best_matches.toDF(key_col, entry_col), estimated_bytes)
    entry = F.col(entry_col)
    verdict = (
        F.when(entry.action == "block", "blocked")
        .when(entry.action == "allow", "allowed")
        .when(extract_host(url).isNull(), "unreadable")
        .when(fetched_at.isNull(), "undated")
        .otherwise("unlisted")
    )
    entry_fields = {
        name: entry[name] for name in (*_ENTRY_KEY_COLUMNS, "valid_from", "valid_to")
    }
    new_columns = {
        "verdict": verdict,
        "kept": ~entry.action.eqNullSafe("block"),
        **entry_fields,
    }
    return (
        captures.join(lookup, capture == F.col(key_col), "left")
        .withColumns(new_columns)
        .drop(key_col, entry_col)
    )
