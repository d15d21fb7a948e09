"""Deduplicate runs of consecutive lines using a suffix array over line ids, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    floor,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from venuepulse.functions.columns import evaluate_once
from venuepulse.functions.text import strip
from venuepulse.llm.documents import document_key, pack_row, unpack_rows
from venuepulse.llm.suffix_array import suffix_array
from venuepulse.operators.ordered import with_increasing_id, with_running_aggregates
from venuepulse.operators.skew import lookup_join, salted_join
from venuepulse.runtime.scratch import materialize

# Number of adjacent suffixes processed together in one task.
_SUFFIXES_PER_BLOCK = 256


def drop_repeated_lines(
    documents: DataFrame, *, min_lines: int = 2, min_chars: int = 200
) -> DataFrame:
    """Remove previously seen runs of lines from each row's ``text`` and add ``n_removed_lines``.

    A run must have at least ``min_lines`` lines or ``min_chars`` characters, so a single short line may repeat.
    Occurrences are ordered by document id, then by start position. The first occurrence of every line is kept.
    Lines are split on line feeds and trimmed for comparison. Blank lines don't interrupt a run, and those inside a
    duplicate run are removed with it.

    Null text stays null, and text with all its lines removed becomes empty. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and get the same result.
    Other columns pass through, but an existing ``n_removed_lines`` is overwritten. Empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")

    def meets_min_length(sizes: Column) -> Column:
        return (size(sizes) >= min_lines) | (
            aggregate(sizes, lit(0), lambda acc, x: acc + x) >= min_chars
        )

    spans = materialize(
        _find_duplicate_spans(documents).filter(meets_min_length(col("sizes")))
    )
    # Deduplicate spans before building the suffix array. Sequence ids are ordered by first occurrence.
    first_occurrences = spans.groupBy("symbols", "sizes").agg(
        F.min("place").alias("place")
    )
    sequences = with_increasing_id(first_occurrences, ["place"], "sequence")

    runs = (
        sequences.withColumn("offset", explode(sequence(lit(0), size("sizes") - 1)))
        # Longer runs are unions of these short runs, which must overlap to cover interior blank lines.
        .withColumn("lines", explode(sequence(lit(1), lit(max(min_lines, 2)))))
        .withColumn(
            "sizes", evaluate_once(F.slice("sizes", col("offset") + 1, col("lines")))
        )
        .filter((size("sizes") == col("lines")) & meets_min_length(col("sizes")))
        .select("sequence", "offset", "lines")
    )
    duplicate_runs = _find_duplicate_runs(
        runs.join(suffix_array(sequences), ["sequence", "offset"])
    )
    removals = materialize(_find_lines_to_remove(spans, sequences, duplicate_runs))

    keyed = documents.select(pack_row(documents), document_key().alias("document"))
    lines, to_remove = col("lines"), col("cut")
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), to_remove), lambda i: lines[i]
    )
    text = when(to_remove.isNull(), col("row.text")).otherwise(
        array_join(retained_lines, "\n")
    )
    deduplicated = (
        lookup_join(keyed, removals, ["document"], "left")
        .withColumn("lines", when(to_remove.isNotNull(), split("row.text", "\n")))
        .withColumn("row", col("row").withField("text", text))
        .withColumn(
            "n_removed_lines", coalesce(array_size(to_remove), lit(0)).cast("long")
        )
    )
    return unpack_rows(deduplicated, "n_removed_lines")


def _find_duplicate_spans(documents: DataFrame) -> DataFrame:
    """Find contiguous spans of lines that occur more than once, since a duplicate run cannot contain a unique line.

    Each span has a location (``place``) and arrays of line ids (``symbols``), lengths (``sizes``) and line ``numbers``.
    """
    line = strip("col")
    lines = materialize(
        documents.select(document_key().alias("document"), "text")
        .select("document", posexplode(split("text", "\n")))
        .filter(line != "")
        .withColumns(
            {"number": col("pos"), "digest": unhex(md5(line)), "size": length(line)}
        )
        .drop("pos", "col")
    )
    duplicate_digests = lines.groupBy("digest").count().filter(col("count") > 1)
    line_ids = with_increasing_id(
        duplicate_digests.select("digest"), ["digest"], "symbol"
    )
    document_window = Window.partitionBy("document").orderBy("number")
    entries = sort_array(collect_list(struct("number", "symbol", "size"))).alias(
        "entries"
    )
    return (
        salted_join(lines, line_ids, ["digest"], "left")
        .select("document", "number", "symbol", "size")
        .distinct()
        .withColumn("stretch", count_if(col("symbol").isNull()).over(document_window))
        .filter(col("symbol").isNotNull())
        .groupBy("document", "stretch")
        .agg(entries)
        .select(
            struct("document", "stretch").alias("place"),
            *(
                col(f"entries.{field}").alias(f"{field}s")
                for field in ("symbol", "size", "number")
            ),
        )
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return all runs except the first occurrence in each suffix array interval.

    Suffixes that start with the same run of n ``lines`` form an interval of the suffix array. A new interval starts
    where the longest common prefix (LCP) with the previous suffix is shorter than n.
    """
    interval_start = when(col("lcp") < col("lines"), col("position"))
    block = floor(col("position") / _SUFFIXES_PER_BLOCK)
    with_intervals = with_running_aggregates(
        runs,
        {"interval": (F.max, interval_start)},
        keys=["lines"],
        block=block,
        order=["position"],
    )
    earliest = with_intervals.groupBy("lines", "interval").agg(
        F.min(struct("sequence", "offset")).alias("run")
    )
    return with_intervals.join(
        earliest.select("run.*", "lines"), ["sequence", "offset", "lines"], "left_anti"
    )


def _find_lines_to_remove(
    spans: DataFrame, sequences: DataFrame, duplicate_runs: DataFrame
) -> DataFrame:
    """Return each document's line numbers to remove, as ``cut``. Later occurrences of a span are removed entirely."""
    runs = duplicate_runs.groupBy("sequence").agg(
        collect_list(struct("offset", "lines")).alias("runs")
    )
    first_occurrences = sequences.select("sequence", "place").join(
        runs, "sequence", "left"
    )
    full_span = array(struct(lit(0).alias("offset"), size("numbers").alias("lines")))

    def get_line_numbers(run: Column) -> Column:
        return sequence(
            col("numbers")[run["offset"]],
            col("numbers")[run["offset"] + run["lines"] - 1],
        )

    line_ranges = transform(
        when(col("sequence").isNull(), full_span).otherwise(col("runs")),
        get_line_numbers,
    )
    return (
        spans.join(first_occurrences, "place", "left")
        .select("place.document", flatten(line_ranges).alias("cut"))
        .filter(col("cut").isNotNull())
        .groupBy("document")
        .agg(array_distinct(flatten(collect_list("cut"))).alias("cut"))
    )
