"""Find all pairs of 64-bit fingerprints within a Hamming distance using a self-join of binary tries.

Trie nodes are traversed in pairs. Each mismatched bit counts as one error, and a pair is pruned as soon as it exceeds
the error budget. A trie is represented by its sorted keys: a node is the range of keys that share a prefix.

If the full budget were available at the root, nothing could be pruned near the top. For a distance of k, the bits are
therefore split into k + 1 blocks, with one trie starting at each block. By the cycle lemma, any matching pair has a
trie with no errors in the first block, at most one in the first two, and so on, so the budget grows by one per block.
The first block must match exactly, so traversing it reduces to a shuffle on that block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from venuepulse.llm.tasks import batches_to_matrices, ship_library
from venuepulse.operators.combine import union_by_name
from venuepulse.operators.skew import lookup_join
from venuepulse.runtime.scratch import materialize

_BITS = 64
# Number of trie levels Spark expands per iteration when a node pair is too large for one task.
_STRIDE = 4
_NODE_PAIR_COLUMNS = ["trie", "depth", "left", "right"]


@dataclass(frozen=True)
class _Tries:
    """The bit rotations and error budgets of the k + 1 tries."""

    max_distance: int

    def block_starts(self) -> list[int]:
        return [
            _BITS * block // (self.max_distance + 1)
            for block in range(self.max_distance + 1)
        ]

    def budgets(self) -> np.ndarray:
        """Return the maximum errors allowed after each bit, indexed by trie and level."""
        starts = self.block_starts()
        bit_to_block = np.searchsorted(starts, np.arange(_BITS), side="right") - 1
        return np.array(
            [
                (np.roll(bit_to_block, -start) - trie) % len(starts)
                for trie, start in enumerate(starts)
            ]
        )

    def rotated(self, col_name: str, back: bool = False) -> Column:
        shift = lit(
            [-start % _BITS if back else start for start in self.block_starts()]
        )[col("trie")]
        wrapped_bits = call_function(
            "shiftrightunsigned", col(col_name), (_BITS - shift) % _BITS
        )
        return call_function("shiftleft", col(col_name), shift).bitwiseOR(wrapped_bits)


def hamming_pairs(
    fingerprints: DataFrame, max_distance: int, *, task_rows: int = 100_000
) -> DataFrame:
    """Return pairs (``first``, ``second``) of distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    Input values must be unique and non-null. Pairs are unordered and appear once per trie that finds them. Spark splits
    node pairs with more than ``task_rows`` keys until each fits in a task, which does not affect the result.
    """
    if not 0 <= max_distance < _BITS or task_rows < 2:
        raise ValueError(
            "The distance must be from 0 to 63 bits, and a task must take at least two keys"
        )
    ship_library(fingerprints.sparkSession)
    tries = _Tries(max_distance)
    depth = _BITS // (max_distance + 1)
    prefix = shiftrightunsigned("key", _BITS - depth)
    keys = (
        fingerprints.withColumn("trie", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("key", tries.rotated("fingerprint"))
        .select(
            "trie",
            lit(depth).alias("depth"),
            prefix.alias("left"),
            prefix.alias("right"),
            "key",
        )
    )
    within_limit = []
    while not (
        oversized := materialize(
            keys.groupBy(_NODE_PAIR_COLUMNS).count().filter(col("count") > task_rows)
        )
    ).isEmpty():
        within_limit.append(
            lookup_join(keys, oversized, _NODE_PAIR_COLUMNS, "left_anti")
        )
        levels = min(_STRIDE, _BITS - depth)
        keys = materialize(
            _expand_node_pairs(
                lookup_join(keys, oversized, _NODE_PAIR_COLUMNS, "left_semi"),
                tries,
                depth,
                levels,
            )
        )
        depth += levels

    partitioned = (
        union_by_name([keys, *within_limit])
        .repartition(*_NODE_PAIR_COLUMNS)
        .sortWithinPartitions(*_NODE_PAIR_COLUMNS, "key")
    )
    pairs = partitioned.mapInArrow(
        partial(_traverse_partition, tries.budgets(), task_rows),
        "trie long, first long, second long",
    )
    return pairs.select(
        *(tries.rotated(side, back=True).alias(side) for side in ("first", "second"))
    )


def _expand_node_pairs(
    keys: DataFrame, tries: _Tries, depth: int, levels: int
) -> DataFrame:
    """Descend ``levels`` levels, emitting each key once per node pair that contains it and is within budget."""
    partner_prefix = (
        shiftrightunsigned("key", _BITS - depth)
        .bitwiseXOR(col("left"))
        .bitwiseXOR(col("right"))
    )
    own_child = shiftrightunsigned("key", _BITS - depth - levels)
    partner_child = shiftleft(partner_prefix, levels).bitwiseOR(col("branch"))
    budget = lit(tries.budgets()[:, depth + levels - 1].tolist())[col("trie")]
    children = {
        "left": least(own_child, partner_child),
        "right": greatest(own_child, partner_child),
    }
    return (
        keys.withColumn("branch", explode(sequence(lit(0), lit(2**levels - 1))))
        .filter(bit_count(own_child.bitwiseXOR(partner_child)) <= budget)
        .withColumns({"depth": lit(depth + levels), **children})
        .select(*_NODE_PAIR_COLUMNS, "key")
    )


def _traverse_partition(
    budgets: np.ndarray, task_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Traverse a partition's node pairs in chunks, buffering each chunk's last pair as it may be incomplete."""
    buffered = np.empty((0, len(_NODE_PAIR_COLUMNS) + 1), np.int64)
    for chunk in batches_to_matrices(batches, task_rows):
        rows = np.concatenate([buffered, chunk])
        complete, buffered = np.split(rows, [_pair_start_indices(rows)[-1]])
        yield from _traverse_node_pairs(complete, budgets, task_rows)
    yield from _traverse_node_pairs(buffered, budgets, task_rows)


def _pair_start_indices(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)])


def _traverse_node_pairs(
    rows: np.ndarray, budgets: np.ndarray, max_pairs: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matching leaf pairs under the given node pairs.

    A frontier has one row per node pair, holding the key ranges of both nodes and the accumulated error count.
    Frontiers larger than ``max_pairs`` are split in half and processed sequentially.
    """
    if not len(rows):
        return
    trie, depth, left, right, keys = rows.T
    starts = _pair_start_indices(rows)
    ends = np.r_[starts[1:], len(rows)]
    in_left = keys.view(np.uint64) >> (_BITS - depth).astype(np.uint64) == left.view(
        np.uint64
    )
    left_ends = starts + np.add.reduceat(in_left.astype(np.int64), starts)
    errors = np.bitwise_count((left ^ right).view(np.uint64))[starts]
    roots = np.column_stack(
        [starts, left_ends, np.where(errors, left_ends, starts), ends, errors]
    )

    frontiers = [(level, roots[depth[starts] == level]) for level in np.unique(depth)]
    while frontiers:
        level, pairs = frontiers.pop()
        if level == _BITS:
            first, second = pairs[:, 0], pairs[:, 2]
            is_match = (
                (first < pairs[:, 1]) & (second < pairs[:, 3]) & (first != second)
            )
            first, second = first[is_match], second[is_match]
            yield pa.record_batch(
                {"trie": trie[first], "first": keys[first], "second": keys[second]}
            )
        elif len(pairs) > max_pairs:
            frontiers += [(level, half) for half in np.array_split(pairs, 2)]
        elif len(pairs):
            children = _child_pairs(pairs, (keys >> (_BITS - 1 - level)) & 1)
            frontiers.append(
                (
                    level + 1,
                    children[children[:, 4] <= budgets[trie[children[:, 0]], level]],
                )
            )


def _child_pairs(pairs: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Split nodes on each key's next bit and return the child pairs that can still reach two distinct leaves."""
    cumulative_ones = np.r_[0, np.cumsum(bits)]

    def split_range(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_index = end - (cumulative_ones[end] - cumulative_ones[start])
        return [(start, split_index), (split_index, end)]

    children = []
    for left_bit, (left_start, left_end) in enumerate(
        split_range(pairs[:, 0], pairs[:, 1])
    ):
        for right_bit, (right_start, right_end) in enumerate(
            split_range(pairs[:, 2], pairs[:, 3])
        ):
            # The last condition drops single-key self-pairs and the reversed duplicate of a sibling pair.
            is_candidate = (
                (left_start < left_end)
                & (right_start < right_end)
                & (right_end - left_start > 1)
            )
            errors = pairs[:, 4] + (left_bit ^ right_bit)
            children.append(
                np.column_stack([left_start, left_end, right_start, right_end, errors])[
                    is_candidate
                ]
            )
    return np.concatenate(children)
