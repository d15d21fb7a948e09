"""Compute the Hilbert curve index of a grid cell as a column expression (Hamilton, 2006)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, call_function, getbit, lit, struct

_MAX_DIMENSIONS = 8


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of ``coordinates``, each below ``2**bits``. Consecutive cells share a face.

    Each bit, starting with the most significant, selects an orthant of the current hypercube. The orthant's rank along
    the curve is the next digit of the index, and determines the entry point and rotation for the next level.
    """
    dimensions = len(coordinates)
    if not (1 <= dimensions <= _MAX_DIMENSIONS and 1 <= dimensions * bits <= 63):
        raise ValueError(
            f"A curve has 1 to {_MAX_DIMENSIONS} dimensions, and 1 to 63 bits in all"
        )
    n_orthants = 2**dimensions
    ranks = sorted(range(n_orthants), key=_gray_code)
    entry_points = [_gray_code((rank - 1) & ~1) if rank else 0 for rank in ranks]
    axes = [
        _trailing_ones((rank - 1) | 1) % dimensions if rank else 0 for rank in ranks
    ]

    def rotate_left(value: Column, shift: Column) -> Column:
        repeated_bits = value * (n_orthants + 1)
        return call_function(
            "shiftright", repeated_bits, dimensions - shift
        ).bitwiseAND(n_orthants - 1)

    def make_state(index: Column, entry: Column, rotation: Column) -> Column:
        return struct(
            index.alias("index"), entry.alias("entry"), rotation.alias("rotation")
        )

    def update_state(state: Column, bit: Column) -> Column:
        orthant = sum(
            getbit(coordinate, bit).cast("int") * 2**axis
            for axis, coordinate in enumerate(coordinates)
        )
        canonical_orthant = rotate_left(
            orthant.bitwiseXOR(state["entry"]), dimensions - state["rotation"]
        )
        return make_state(
            state["index"] * n_orthants + lit(ranks)[canonical_orthant],
            state["entry"].bitwiseXOR(
                rotate_left(lit(entry_points)[canonical_orthant], state["rotation"])
            ),
            (state["rotation"] + lit(axes)[canonical_orthant] + 1) % dimensions,
        )

    initial_state = make_state(lit(0).cast("long"), lit(0), lit(0))
    return aggregate(lit(list(reversed(range(bits)))), initial_state, update_state)[
        "index"
    ]


def _gray_code(number: int) -> int:
    return number ^ (number >> 1)


def _trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1
