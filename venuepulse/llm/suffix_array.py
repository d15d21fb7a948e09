"""Build a generalised suffix array and longest common prefix (LCP) array over integer sequences."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from venuepulse.operators.combine import union_by_name
from venuepulse.operators.ordered import (
    so_far,
    with_global_row_number,
    with_increasing_id,
)
from venuepulse.operators.skew import salted_join
from venuepulse.runtime.scratch import materialize, release

_SUFFIX_KEYS = ["sequence", "offset"]


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Return one row per suffix of the ``symbols`` arrays. Each array must have a unique numeric ``sequence`` id.

    Output columns are ``sequence``, ``offset`` (zero-based), ``position`` in lexicographic order (one-based) and
    ``lcp``, the length of the prefix shared with the previous suffix. Ties are broken by sequence id.
    """
    suffixes = sequences.select(
        "sequence", size("symbols").alias("length"), posexplode("symbols")
    ).select(
        "sequence",
        col("pos").alias("offset"),
        (col("length") - col("pos")).alias("length"),
        array("col").alias("ranks"),
    )
    ranked_dfs = _rank_by_doubling(suffixes)
    sorted_df = with_global_row_number(union_by_name(ranked_dfs), ["ranks", "sequence"])
    release(*ranked_dfs)
    return _with_lcp(sorted_df)


def _rank_by_doubling(suffixes: DataFrame) -> list[DataFrame]:
    """Extend ``ranks`` into a sort key by prefix doubling (Manber and Myers, 1993), returning materialised DataFrames.

    Entry k ranks the first 2**k symbols, using entry k - 1 of each half. Only distinct rank pairs are sorted, so a very
    frequent substring adds just one row to the sort. A suffix is unresolved (``is_open``) while its group can still
    split, and fully resolved sequences are excluded from later iterations. The ranks have converged once an iteration
    splits no group.
    """
    columns = suffixes.columns
    pair_keys = ["rank", "next_rank"]
    is_open = col("is_open")
    window = Window.partitionBy("sequence").orderBy("offset")
    is_active = bool_or(is_open).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    extended_ranks = when(is_open, array_append("ranks", col("name"))).otherwise(
        col("ranks")
    )
    suffixes = suffixes.withColumns({"rank": col("ranks")[0], "is_open": lit(True)})
    ranked_dfs: list[DataFrame] = []
    intermediate_dfs: list[DataFrame] = []
    prev_num_unresolved = None
    for level in count():
        next_rank = lead("rank", 2**level, -1).over(window).alias("next_rank")
        rank_pairs = materialize(
            suffixes.select(
                *columns, "is_open", "rank", next_rank, is_active.alias("goes_on")
            )
        )
        release(*intermediate_dfs)
        if level:
            ranked_dfs.append(
                materialize(rank_pairs.filter("NOT goes_on").select(columns))
            )
        active_df = rank_pairs.filter("goes_on")
        may_split = (count_if(is_open) > 1) & (F.max("length") > 2 ** (level + 1))
        groups = active_df.groupBy(pair_keys).agg(
            bool_or(is_open).alias("was_open"), may_split.alias("may_split")
        )
        new_ranks = with_increasing_id(groups, pair_keys, "name")
        intermediate_dfs = [rank_pairs, new_ranks]
        suffixes = salted_join(active_df, new_ranks, pair_keys).withColumns(
            {"ranks": extended_ranks, "rank": col("name"), "is_open": col("may_split")}
        )
        num_subgroups, num_unresolved = new_ranks.agg(
            count_if("was_open"), count_if("may_split")
        ).first()
        if not num_unresolved or num_subgroups == prev_num_unresolved:
            ranked_dfs.append(materialize(suffixes.select(columns)))
            release(*intermediate_dfs)
            return ranked_dfs
        prev_num_unresolved = num_unresolved


def _with_lcp(sorted_df: DataFrame) -> DataFrame:
    """Add ``lcp`` using the irreducible LCP algorithm of Kärkkäinen, Manzini and Puglisi (2009).

    If two adjacent suffixes remain adjacent after dropping their first symbol, their LCP decreases by one. Only the
    remaining (irreducible) pairs are compared symbol by symbol, for O(n log n) comparisons in total. ``ranks`` bounds
    the search: suffixes that match in k entries have an LCP of at least 2**(k - 1) and less than 2**k. Suffixes that
    match in all entries are equal, regardless of how many iterations ran.
    """
    window = Window.partitionBy("sequence").orderBy("offset")
    prev_df = sorted_df.select(
        (col("position") + 1).alias("position"),
        struct(*_SUFFIX_KEYS, "ranks").alias("before"),
    )
    matching_ranks = F.filter(
        "ranks", lambda rank, level: rank == get("before.ranks", level)
    )
    unequal_bound = F.pow(2, coalesce(array_size(matching_ranks), lit(0))).cast("long")
    bound = when(col("ranks") == col("before.ranks"), 2 * col("length")).otherwise(
        unequal_bound
    )
    alignment = struct("before.sequence", col("before.offset") - col("offset"))
    adjacent_pairs = materialize(
        sorted_df.join(prev_df, "position", "left")
        .withColumn("bound", bound)
        .select(
            *_SUFFIX_KEYS,
            "position",
            "length",
            "bound",
            col("before").dropFields("ranks").alias("before")
        )
        .withColumn(
            "reducible",
            lag(when(col("bound") > 1, alignment)).over(window) == alignment,
        )
    )

    symbols = sorted_df.select(
        struct(*_SUFFIX_KEYS).alias("place"), col("ranks")[0].alias("symbol")
    )
    min_lcp = shiftright("bound", 1)
    max_lcp = least(col("bound") - 1, col("length"))

    def symbol_key(sequence: str, offset: str) -> Column:
        return struct(
            col(sequence).alias("sequence"),
            (col(offset) + col("step")).cast("int").alias("offset"),
        )

    is_irreducible = ~coalesce("reducible", lit(False))
    probes = (
        adjacent_pairs.filter(is_irreducible & (min_lcp < max_lcp))
        .withColumn("step", explode(F.sequence(min_lcp, max_lcp - 1)))
        .select(
            *_SUFFIX_KEYS,
            "step",
            explode(
                array(
                    symbol_key(*_SUFFIX_KEYS),
                    symbol_key("before.sequence", "before.offset"),
                )
            )
        )
        .withColumnRenamed("col", "place")
    )
    mismatches = (
        probes.join(symbols, "place", "left")
        .groupBy(*_SUFFIX_KEYS, "step")
        .agg(
            ((F.count("symbol") < 2) | (F.min("symbol") != F.max("symbol"))).alias(
                "differ"
            )
        )
        .filter("differ")
        .groupBy(_SUFFIX_KEYS)
        .agg(F.min("step").alias("mismatch"))
    )
    # The end offset of the common prefix is non-decreasing within a sequence.
    lcp_end = F.max(
        when(is_irreducible, col("offset") + coalesce("mismatch", max_lcp))
    ).over(so_far(window))
    lcp = (lcp_end - col("offset")).cast("int").alias("lcp")
    return adjacent_pairs.join(mismatches, _SUFFIX_KEYS, "left").select(
        *_SUFFIX_KEYS, "position", lcp
    )
