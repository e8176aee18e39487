"""Bit-level operations on H3 cell ids.

From the most significant bit: the mode (1 for a cell) at bit 59, the resolution at bit 52, the base
cell at bit 45, then fifteen three-bit digits, one per resolution. Digits beyond the cell's
resolution are unused and set to 7.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MODE_OFFSET = 59
RESOLUTION_OFFSET = 52
BASE_CELL_OFFSET = 45
MAX_RESOLUTION = 15
BASE_CELL_COUNT = 122

# The twelve pentagonal base cells, which have no child with digit 1.
PENTAGON_BASE_CELLS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)


def get_digit_offset(resolution: int) -> int:
    """Return the bit offset of the digit for ``resolution``."""
    return 3 * (MAX_RESOLUTION - resolution)


def get_centre_cell(base_cell: int, resolution: int) -> int:
    """Return the id of a base cell's centre child at ``resolution`` (all used digits are 0)."""
    header = (
        1 << MODE_OFFSET
        | resolution << RESOLUTION_OFFSET
        | base_cell << BASE_CELL_OFFSET
    )
    return header | (1 << get_digit_offset(resolution)) - 1


def cell_to_string(cell: Column | str) -> Column:
    """Format a numeric cell id as the standard 15-digit lower-case hex string."""
    return F.lower(F.hex(cell))


def get_cell_resolution(cell: Column | str) -> Column:
    """Extract the resolution from a numeric cell id."""
    return (F.shiftright(cell, RESOLUTION_OFFSET) % 16).cast("int")


def get_cell_ancestor(cell: Column, levels: int) -> Column:
    """Return the id of the ancestor ``levels`` resolutions coarser; 1 gives the parent."""
    ancestor = cell - (levels << RESOLUTION_OFFSET)
    return ancestor.bitwiseOR(_unused_digit_mask(ancestor))


def parse_cell(text: Column) -> Column:
    """Parse a lower-case H3 cell string into a numeric id; null if it is invalid."""
    cell = F.when(text.rlike(r"\A8[0-9a-f]{14}\z"), F.conv(text, 16, 10).cast("bigint"))
    base_cell = F.shiftright(cell, BASE_CELL_OFFSET) % 128
    octal = F.conv(cell.cast("string"), 10, 8)
    digits = F.substring(octal, -MAX_RESOLUTION, get_cell_resolution(cell))
    is_valid = (
        (base_cell < BASE_CELL_COUNT)
        & (cell.bitwiseOR(_unused_digit_mask(cell)) == cell)
        & ~digits.contains("7")
        & ~(base_cell.isin(*PENTAGON_BASE_CELLS) & digits.rlike("^0*1"))
    )
    return F.when(is_valid, cell)


def _unused_digit_mask(cell: Column) -> Column:
    unused_bits = (MAX_RESOLUTION - get_cell_resolution(cell)) * 3
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), unused_bits) - 1
