"""Mix sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from venuepulse.llm.documents import pack_row, stored_size, unpack_rows
from venuepulse.operators.skew import lookup_join
from venuepulse.runtime.scratch import materialize
from venuepulse.runtime.session import shuffle_partitions

# Maximum number of copies of one document that a task generates per batch.
_COPIES_PER_BATCH = 64


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample documents so that each ``source`` has its target share, and return them in a random global order.

    ``weights`` need not be normalized. Unlisted sources are dropped, and the weight of a source with no documents is
    redistributed to the others. By default, a source's weight is its size to the power 1 / ``temperature``. Source
    sizes are sums of ``size``, which defaults to bytes. The expected output size is ``epochs`` times the input size.

    Each document's copy count is Poisson distributed with its source's ``repetition_rate`` as the mean. The draw
    depends only on the seed, document id and text, so reruns and task retries are deterministic. Copies get a 0-based
    ``copy`` index and are sorted by ``shuffle_key``. ``annotate`` adds these three columns, overwriting existing ones.

    A null source is treated as its own source, null text as empty, and rows with null ids are sampled by their text.
    Duplicate rows are counted separately and get the same draw. Empty input returns no rows.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or temperature <= 0
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    source_sizes = documents.groupBy(source_key).agg(
        F.sum(stored_size() if size is None else size).alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(col("origin.source"), weights)
    )
    rates, max_rate = _compute_sampling_rates(materialize(source_sizes), weight, epochs)

    hashed = documents.select(
        pack_row(documents),
        source_key,
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    uniform = shiftrightunsigned("draw", 11) / float(2**53)
    with_copy_counts = lookup_join(hashed, rates, ["origin"]).withColumn(
        "copies", poisson_quantile(uniform, col("repetition_rate"))
    )
    shuffled = (
        _explode_copies(
            with_copy_counts, spread=max_rate > _COPIES_PER_BATCH
        ).withColumns(
            {"shuffle_key": xxhash64("draw", "copy"), "partition": spark_partition_id()}
        )
        # The partition id is only a tiebreaker, to split large groups of duplicate rows across tasks.
        .orderBy("shuffle_key", "partition")
    )
    return (
        unpack_rows(shuffled, "copy", "repetition_rate", "shuffle_key")
        if annotate
        else unpack_rows(shuffled)
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    The PMF is computed in log space, since it underflows for small counts when the mean is large. The tail beyond the
    last count evaluated has a mass below 1e-20, well under the precision of a double near 1.
    """

    def make_state(log_mass: Column, cdf: Column, quantile: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), cdf.alias("below"), quantile.alias("quantile")
        )

    def update_state(state: Column, count: Column) -> Column:
        cdf = state["below"] + exp(state["log_mass"])
        next_state = make_state(
            state["log_mass"] + log(mean / (count + 1)), cdf, count + 1
        )
        return when(cdf <= probability, next_state).otherwise(state)

    counts = sequence(lit(0), ceil(mean + 10 * sqrt(mean) + 15).cast("int"))
    return aggregate(counts, make_state(-mean, lit(0.0), lit(0)), update_state)[
        "quantile"
    ]


def _lookup_source_weight(
    source: Column, weights: Mapping[str | None, float]
) -> Column:
    cases = (
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _compute_sampling_rates(
    source_sizes: DataFrame, weight: Column, epochs: float
) -> tuple[DataFrame, float]:
    """Return the sampling rate (mean copies per document) of each source with positive weight, and the maximum rate."""
    weighted = source_sizes.filter(col("size") > 0).withColumn("weight", weight)
    raw_rate = col("weight") / col("size")
    total_size, total_weight, max_raw_rate = weighted.agg(
        F.sum("size"), F.sum("weight"), F.max(raw_rate)
    ).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    rates = weighted.filter(col("weight") > 0).select(
        "origin", (raw_rate * scale).alias("repetition_rate")
    )
    return rates, scale * (max_raw_rate or 0.0)


def _explode_copies(df: DataFrame, spread: bool) -> DataFrame:
    """Replicate rows in batches. ``spread`` repartitions the batches first to avoid skew from heavy upsampling."""
    last_copy = col("copies") - 1
    batches = df.withColumn(
        "lot",
        explode(
            when(last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_BATCH)))
        ),
    )
    if spread:
        batches = batches.repartition(
            shuffle_partitions(df.sparkSession), "draw", "lot"
        )
    return batches.withColumn(
        "copy",
        explode(sequence("lot", least(last_copy, col("lot") + _COPIES_PER_BATCH - 1))),
    )
