"""Column expressions that compute a Hilbert curve index over multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    from_json,
    get,
    lit,
    struct,
    when,
)

from trackatlas.operators.ordering import assign_range_slices, with_running_total

# The state transition table has ``n * 4**n`` entries for ``n`` dimensions.
MAX_DIMENSIONS = 5


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array from a single literal rather than one literal per value."""
    return from_json(lit(str(list(values))), "array<bigint>")


def count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Binary search a sorted array of ``size`` items to count those <= ``value``; 0 for null."""
    steps = lit([1 << bit for bit in reversed(range(size.bit_length() or 1))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def quantiles(df: DataFrame, column: str, weight_column: str, bits: int) -> list[tuple]:
    """Return ``(bin, minimum value)`` for each non-empty bin out of ``2**bits`` equal-weight bins.

    The quantiles are exact and computed over all rows. Bins preserve sort order, so they work for
    strings as well as numbers. A value that spans several bins is assigned to the middle one.
    """
    value_weights = df.groupBy(col(column).alias("value")).agg(
        F.sum(weight_column).alias("amount")
    )
    totals = with_running_total(
        assign_range_slices(value_weights, ["value"]), ["value"], "amount"
    )
    bin_id = expr(
        f"CAST((running_total - amount / 2) / grand_total * {1 << bits} AS INT)"
    )
    bins = totals.where("value IS NOT NULL").groupBy(bin_id.alias("cell"))
    return sorted(bins.agg(F.min("value")).collect())


def quantise(value: Column, bins: Sequence[tuple]) -> Column:
    """Map a value to its bin, given its column's ``quantiles``. Nulls map to bin 0."""
    lower_bounds = array(*(lit(lower_bound) for _, lower_bound in bins))
    bin_ids = long_array([0, *(bin_id for bin_id, _ in bins)])
    return get(bin_ids, count_at_most(lower_bounds, len(bins), value))


def _build_state_table(dimensions: int) -> list[int]:
    """Build the table that maps (orientation, corner) to (next orientation, curve position).

    An orientation is the curve's entry corner and exit axis, as in Hamilton's "Compact Hilbert
    Indices". The table is indexed by ``orientation * num_corners + corner``, and its values are
    ``next_orientation * num_corners + position``.
    """
    num_corners = 1 << dimensions

    def rotated_gray_code(number: int, axis: int) -> int:
        code = (number ^ number >> 1) << (axis + 1)
        return (code | code >> dimensions) % num_corners

    table = [0] * (dimensions * num_corners * num_corners)
    for orientation in range(dimensions * num_corners):
        entry, axis = divmod(orientation, dimensions)
        for position in range(num_corners):
            even_position = position + position % 2
            axis_offset = (
                (even_position & -even_position).bit_length() - 1 if position else 0
            )
            next_entry = entry ^ rotated_gray_code(max(even_position - 2, 0), axis)
            next_orientation = (
                next_entry * dimensions + (axis + axis_offset + 1) % dimensions
            )
            corner = entry ^ rotated_gray_code(position, axis)
            table[orientation * num_corners + corner] = (
                next_orientation * num_corners + position
            )
    return table


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a grid cell. Each coordinate must be below ``2**bits``."""
    if not (1 <= len(coords) <= MAX_DIMENSIONS and 1 <= len(coords) * bits <= 62):
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and 62 bits in all"
        )
    num_corners = 1 << len(coords)
    state_table = long_array(_build_state_table(len(coords)))

    def make_state(cell: Column, transition: Column, index: Column) -> Column:
        return struct(
            cell.alias("cell"), transition.alias("turn"), index.alias("index")
        )

    def next_state(state: Column, bit_mask: Column) -> Column:
        axis_bits = (
            (state.cell[axis].bitwiseAND(bit_mask) > 0).cast("int")
            for axis in range(len(coords))
        )
        corner = sum(axis_bit * (1 << axis) for axis, axis_bit in enumerate(axis_bits))
        transition = get(
            state_table, (state.turn - state.turn % num_corners + corner).cast("int")
        )
        return make_state(
            state.cell,
            transition,
            state["index"] * num_corners + transition % num_corners,
        )

    zero = lit(0).cast("bigint")
    bit_masks = long_array([1 << bit for bit in reversed(range(bits))])
    return aggregate(bit_masks, make_state(array(*coords), zero, zero), next_state)[
        "index"
    ]
