"""Text quality rules and host-level filtering by failure rate. No Python code runs on the executors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from venuepulse.functions.columns import ColumnOrName, as_column, column_named
from venuepulse.llm.documents import WHITE_SPACE, pack_row, text_or_empty, unpack_rows
from venuepulse.operators.skew import lookup_join
from venuepulse.runtime.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]+"
_WINDOW_WORDS = 3
# Bounds on prior strength, in documents: at least that of a uniform prior, and finite when hosts have similar rates.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 10_000.0


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, parameterized by mean and strength (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def evaluate_host_rules(
    documents: DataFrame,
    host: ColumnOrName = "source",
    *,
    carry: Sequence[str] = ("doc_id",),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the ``carry`` columns, ``METRIC_COLUMNS`` and the text and host quality results for each input row.

    ``base_failed`` flags texts with fewer than ``min_words`` words, or more than ``max_repeat_percent`` of their words
    in repeated trigrams. ``host_failure_rate`` is the fraction of the host's texts that fail, shrunk towards the global
    mean so that a few bad pages don't exclude a small host. ``kept`` is true if the text passes and the rate is at most
    ``max_failure_rate``. For crawled pages, pass ``extract_host("url")`` as the host.

    Null text is treated as empty and fails. Rows without a host get a null rate and are evaluated on their text alone.
    Texts are not truncated, duplicate rows are counted separately, and empty input returns no rows. Output columns
    overwrite ``carry`` columns of the same name.
    """
    packed = documents.select(
        pack_row(documents.select(*map(column_named, carry))),
        as_column(host).cast("string").alias("host"),
        text_or_empty().alias("text"),
    )
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics = materialize(
        _with_text_metrics(packed).select(
            "row", "host", *METRIC_COLUMNS, failed.alias("base_failed")
        )
    )
    host_stats = materialize(
        metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("base_failed").alias("failures"))
    )
    rate = fit_beta_prior(host_stats).shrink(col("failures"), col("documents"))
    with_rates = lookup_join(
        metrics,
        host_stats.select("host", rate.alias("host_failure_rate")),
        ["host"],
        "left",
    )
    host_passes = coalesce(col("host_failure_rate") <= max_failure_rate, lit(True))
    results = with_rates.withColumn("kept", ~col("base_failed") & host_passes)
    return unpack_rows(
        results, *METRIC_COLUMNS, "base_failed", "kept", "host", "host_failure_rate"
    )


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase hostname without a leading ``www.``, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(as_column(url), lit("HOST"))), r"^www\.", ""
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a prior to per-host ``documents`` and ``failures`` by beta-binomial method of moments (Kleinman, 1973)."""
    size = col("documents").cast("double")
    failures = col("failures").cast("double")
    n_hosts, n_documents, n_failures, sum_squared_sizes, weighted_squared_rates = (
        host_stats.agg(
            count("*"),
            F.sum(size),
            F.sum(failures),
            F.sum(size * size),
            F.sum(failures * failures / size),
        ).first()
    )
    mean = n_failures / n_documents if n_hosts else 0.0
    if n_hosts < 2 or n_documents == n_hosts or mean in (0, 1):
        return BetaPrior(mean, _MIN_STRENGTH)
    # Sampling noise alone gives an expected value of n_hosts - 1. Any excess is between-host variance.
    chi_squared = (weighted_squared_rates - n_documents * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_documents - sum_squared_sizes / n_documents - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MAX_STRENGTH
    return BetaPrior(mean, min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH))


def _with_text_metrics(df: DataFrame) -> DataFrame:
    """Add ``METRIC_COLUMNS``. Arrays are projected first so Spark doesn't recompute them on every use in a lambda."""
    words, lines = col("words"), col("lines")
    arrays = {
        "words": array_remove(split("text", f"[{WHITE_SPACE}]+"), ""),
        "lines": F.filter(
            split("text", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        ),
    }
    metrics = {
        "n_words": F.size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": octet_length("text")
        - octet_length(regexp_replace("text", _SYMBOL_PATTERN, "")),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(_repeated_window_starts(col("windows"))),
    }
    return (
        df.withColumns(arrays)
        .withColumn("windows", _sorted_windows(words))
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
    )


def _sorted_windows(words: Column) -> Column:
    """Return the hash and start index of each sliding window, sorted so that duplicates are adjacent."""

    def hash_window(start: Column) -> Column:
        content_hash = xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(content_hash.alias("content"), start.alias("start"))

    starts = when(
        F.size(words) >= _WINDOW_WORDS, sequence(lit(0), F.size(words) - _WINDOW_WORDS)
    )
    return sort_array(transform(starts.otherwise(array()), hash_window))


def _repeated_window_starts(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        return window["content"].isin(
            get(windows, index - 1)["content"], get(windows, index + 1)["content"]
        )

    return F.filter(windows, is_repeated)["start"]


def _count_covered_words(starts: Column) -> Column:
    word_indices = transform(
        starts,
        lambda start: array(*(start + offset for offset in range(_WINDOW_WORDS))),
    )
    return F.size(array_distinct(flatten(word_indices)))
