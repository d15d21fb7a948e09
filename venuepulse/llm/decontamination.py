"""Detect benchmark contamination in a corpus, even with changed numbers, names or units. Uses no Python UDFs.

Items and documents are converted to templates, whose token windows (n-grams) are joined by hash. Matches with the same
offset between item and document form an alignment. Windows with the item's original values always count. The others
count only if the alignment binds its slots consistently: each item value maps to one document value, and distinct
names stay distinct. A window of mostly placeholders matches any numeric table, so with changed values it counts only
if its alignment also has an anchor: a window in which over a quarter of the tokens are literal words from the item.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    rtrim,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from venuepulse.llm.documents import document_key, pack_row, text_or_empty, unpack_rows
from venuepulse.llm.templates import NAME, UNIT, folded, is_slot, to_template, tokenize
from venuepulse.operators.skew import fits_broadcast, lookup_join, tiled_join
from venuepulse.runtime.scratch import materialize

# Up to two million 64-bit words, for a false positive rate of about 1% with ten million item windows.
_BLOOM_WORD_INDEX_BITS = 21
_BLOOM_NUM_HASHES = 4


@dataclass(frozen=True)
class LeakRule:
    """Leak thresholds: a document's consistent windows must cover ``min_tokens`` or ``min_share`` of an item.

    An item shorter than ``window`` must match in full. Items with fewer than ``min_item_tokens`` tokens are never
    reported, because their matches are indistinguishable from chance.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    min_item_tokens: int = 4


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it leaks.

    The columns are ``doc_id``, ``item_id``, ``matched_tokens``, ``item_tokens``, ``reparameterised`` (at least one
    slot value differs from the item's) and ``document``, a key that distinguishes different texts with the same id.

    The full text is searched, ignoring whitespace and punctuation; all-uppercase and all-lowercase copies also match.
    Null and empty texts match nothing, and null ids are kept. Duplicate (id, text) rows in either table count
    once. Other columns are ignored. If either table is empty, the result is empty.
    """
    index = materialize(_item_windows(benchmark, rule).distinct())
    widths = sorted(
        width for (width,) in index.select(size("kinds")).distinct().collect()
    ) or [rule.window]
    window_tokens = F.slice("tokens", col("start") + 1, widths[-1]).alias("found")
    candidates = _apply_bloom_filter(index, _document_windows(documents, widths))
    hits = materialize(candidates.select("document", "start", "window", window_tokens))
    matches = (
        hits.join(broadcast(index), "window")
        if fits_broadcast(index)
        else tiled_join(hits, index, ["window"])
    )

    min_matched_tokens = least(
        lit(rule.min_tokens), rule.min_share * col("item.tokens")
    )
    return (
        _aggregate_alignments(matches)
        .select("document", "item", "changed", explode("covered").alias("token"))
        .groupBy("document", "item")
        .agg(
            size(collect_set("token")).alias("matched_tokens"),
            bool_or("changed").alias("reparameterised"),
        )
        .filter(col("matched_tokens") >= min_matched_tokens)
        .withColumn("item_tokens", col("item.tokens"))
        .select(
            "document.doc_id",
            "item.item_id",
            "matched_tokens",
            "item_tokens",
            "reparameterised",
            "document",
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Annotate every input row with ``contaminated``, its number of leaked items and its longest leak, if any.

    That leak is described by ``item_id``, ``matched_tokens`` and ``reparameterised``; ties go to the smallest item id.
    These columns and ``n_items`` replace input columns of the same name. See ``find_leaks`` for the matching rules.
    """
    longest_leak = F.min(
        struct(-col("matched_tokens"), "item_id", "matched_tokens", "reparameterised")
    )
    leak_stats = (
        find_leaks(documents, benchmark, rule)
        .groupBy("document")
        .agg(count("*").alias("n_items"), longest_leak.alias("leak"))
        .select(
            "document",
            "n_items",
            "leak.item_id",
            "leak.matched_tokens",
            "leak.reparameterised",
        )
    )
    flagged = lookup_join(
        _pack_with_document_key(documents),
        materialize(leak_stats),
        ["document"],
        "left",
    ).withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": coalesce("n_items", lit(0)),
        }
    )
    return unpack_rows(
        flagged,
        "contaminated",
        "n_items",
        "item_id",
        "matched_tokens",
        "reparameterised",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents reported by ``find_leaks``. Other rows, including duplicates, are returned unchanged."""
    contaminated_keys = materialize(
        find_leaks(documents, benchmark, rule).select("document").distinct()
    )
    return unpack_rows(
        lookup_join(
            _pack_with_document_key(documents),
            contaminated_keys,
            ["document"],
            "left_anti",
        )
    )


def _pack_with_document_key(documents: DataFrame) -> DataFrame:
    return documents.select(pack_row(documents), document_key().alias("document"))


def _window_hash(width: int) -> Column:
    return xxhash64(
        *(get("template", col("start") + offset) for offset in range(width))
    )


def _item_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Generate the windows of each item and of its case-folded form, as names are undetectable in single-case text."""
    token_count = size("tokens")
    case_variants = explode(array_distinct(array("text", folded(col("text")))))
    return (
        benchmark.select(
            "item_id",
            xxhash64("text").alias("text_hash"),
            case_variants.alias("spelling"),
        )
        .withColumn("tokens", tokenize(col("spelling")))
        .filter(token_count >= rule.min_item_tokens)
        .withColumn("template", to_template(col("tokens")))
        .withColumn(
            "start",
            explode(sequence(lit(0), greatest(token_count - rule.window, lit(0)))),
        )
        .select(
            # The hash skips the nulls past the end of a short item, so it equals the hash of a narrower window.
            _window_hash(rule.window).alias("window"),
            struct("item_id", "text_hash", token_count.alias("tokens")).alias("item"),
            col("start").alias("item_start"),
            F.slice("template", col("start") + 1, rule.window).alias("kinds"),
            transform(F.slice("tokens", col("start") + 1, rule.window), folded).alias(
                "expected"
            ),
        )
    )


def _document_windows(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Generate all windows of the given widths lazily, so only those that pass the Bloom filter are materialized."""
    last_start = size("tokens") - widths[0]
    hashes = [_window_hash(width) for width in widths]
    return (
        documents.select(
            document_key().alias("document"), tokenize(text_or_empty()).alias("tokens")
        )
        .withColumn("template", to_template(col("tokens")))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn(
            "window", hashes[0] if len(hashes) == 1 else explode(array(*hashes))
        )
    )


def _apply_bloom_filter(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the windows that pass a Bloom filter built from the index: all matches and a few false positives.

    The filter's size is bounded, so it can be broadcast for any benchmark and the corpus is never shuffled.
    """
    word_index = shiftrightunsigned("window", 64 - _BLOOM_WORD_INDEX_BITS).alias("word")
    probe_bits = (
        expr(f"shiftleft(1L, int((window >>> {6 * probe}) & 63))")
        for probe in range(_BLOOM_NUM_HASHES)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), probe_bits)
    bitset = broadcast(index.groupBy(word_index).agg(bit_or(mask).alias("bits")))
    return (
        windows.withColumn("word", word_index)
        .join(bitset, "word")
        .filter(mask.bitwiseAND(col("bits")) == mask)
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Return each alignment's covered item tokens and whether a slot changed. Group size is bounded by item length."""

    def bind_slot(kind: Column, position: Column) -> Column:
        values = (
            _normalize_slot_value(kind, col(side)[position]).alias(side)
            for side in ("expected", "found")
        )
        return struct(kind.alias("kind"), *values)

    def collect_distinct_elements(arrays: Column | str) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    def has_changes(slots: Column) -> Column:
        return exists(slots, lambda slot: slot["expected"] != slot["found"])

    def is_consistent(slots: Column) -> Column:
        name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
        return all_distinct(slots["expected"]) & all_distinct(name_slots["found"])

    def build_coverage(covered_column: str, changed: Column) -> Column:
        return struct(col(covered_column).alias("covered"), changed.alias("changed"))

    slots = col("slots")
    standalone_slots = col("firm_slots")
    width = size("kinds")
    is_anchor = 4 * size(slots) < 3 * width
    # Anchor and verbatim windows match on their own, so slot conflicts in nearby numeric windows don't invalidate them.
    is_standalone = is_anchor | ~has_changes(slots)
    covered_positions = sequence("item_start", col("item_start") + width - 1)
    best_coverage = (
        when(
            col("anchored") & is_consistent(slots),
            build_coverage("covered", has_changes(slots)),
        )
        .when(
            is_consistent(standalone_slots),
            build_coverage("firm_covered", has_changes(standalone_slots)),
        )
        .otherwise(build_coverage("verbatim", lit(False)))
    )
    return (
        matches.withColumn(
            "slots",
            F.filter(transform("kinds", bind_slot), lambda slot: is_slot(slot["kind"])),
        )
        .groupBy("document", "item", (col("start") - col("item_start")).alias("shift"))
        .agg(
            bool_or(is_anchor).alias("anchored"),
            collect_distinct_elements("slots").alias("slots"),
            collect_distinct_elements(covered_positions).alias("covered"),
            collect_distinct_elements(when(is_standalone, slots)).alias("firm_slots"),
            collect_distinct_elements(when(is_standalone, covered_positions)).alias(
                "firm_covered"
            ),
            collect_distinct_elements(
                when(~has_changes(slots), covered_positions)
            ).alias("verbatim"),
        )
        .withColumn("reading", best_coverage)
        .select("document", "item", "reading.*")
    )


def _normalize_slot_value(kind: Column, token: Column) -> Column:
    """Case-fold a slot value and strip the plural suffix from units, since it depends on the preceding number."""
    return when(kind == UNIT, rtrim(folded(token), lit("S"))).otherwise(folded(token))
