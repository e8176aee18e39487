"""Assign each row to an H3 cell and measure the failure rate of the point-in-polygon join."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid import municipality
from civicgrid.functions.cell_ids import cell_to_string
from civicgrid.functions.numbers import finite
from civicgrid.functions.sphere import BoundingBox
from civicgrid.operators.containment import PolygonIndex
from civicgrid.operators.h3 import with_h3_cell

FAILED_MATCH_KINDS = ("computed", "outside_region")


def coordinate_count() -> Column:
    """Count how many of ``longitude`` and ``latitude`` are finite numbers: 0, 1 or 2."""
    return sum(
        finite(name).isNotNull().cast("int") for name in ("longitude", "latitude")
    )


def assign_cells(
    points: DataFrame,
    cells: PolygonIndex,
    resolution: int = municipality.HEX_RESOLUTION,
    region: BoundingBox = municipality.SERVICE_REGION,
    sentinel: str = municipality.NO_LOCATION_CELL,
    missing: Literal["both", "any"] = "both",
) -> DataFrame:
    """Add ``h3_level<resolution>_index`` and ``match_kind`` without dropping or duplicating rows.

    ==================  ===============================================================
    ``no_location``     both coordinates missing: the sentinel
    ``one_coordinate``  one missing: null, or the sentinel if ``missing`` is "any"
    ``polygon``         inside a polygon of ``cells``: the lowest matching key
    ``computed``        in no polygon but within ``region``: the H3 id of the point
    ``outside_region``  anywhere else: null
    ==================  ===============================================================
    """
    matched_key = F.col(cells.key)
    num_coordinates = coordinate_count()
    located = with_h3_cell(
        cells.locate(points),
        "_computed",
        resolution,
        where=matched_key.isNull() & region.contains(),
        worldwide=region != municipality.SERVICE_REGION,
    )
    is_missing = num_coordinates < {"both": 1, "any": 2}[missing]
    cell = F.when(is_missing, sentinel).otherwise(
        F.coalesce(matched_key, cell_to_string("_computed"))
    )
    match_kind = (
        F.when(matched_key.isNotNull(), "polygon")
        .when(num_coordinates == 0, "no_location")
        .when(num_coordinates == 1, "one_coordinate")
        .when(F.col("_computed").isNotNull(), "computed")
        .otherwise("outside_region")
    )
    indexed = located.withColumns(
        {f"h3_level{resolution}_index": cell, "match_kind": match_kind}
    )
    return indexed.drop(cells.key, "_computed")


def failed_joins(indexed: DataFrame) -> DataFrame:
    """Return the rows from :func:`assign_cells` that have both coordinates but match no polygon."""
    return indexed.filter(F.col("match_kind").isin(*FAILED_MATCH_KINDS))


def build_failure_report(
    points: DataFrame,
    matched: Column,
    by: Sequence[Column | str] = (),
    max_rate: float = municipality.MAX_JOIN_FAILURE_RATE,
) -> DataFrame:
    """Report the fraction of eligible rows not ``matched``, and whether it exceeds ``max_rate``.

    Rows are eligible if they have both coordinates. Returns one row per group, or a single row if
    ``by`` is empty. A group with no eligible rows has a null rate and passes the check.
    """
    return with_failure_rate(
        points.groupBy(*by).agg(*failure_count_exprs(matched)), max_rate
    )


def failure_count_exprs(matched: Column) -> list[Column]:
    """Return the aggregate expressions used by :func:`build_failure_report`."""
    num_coordinates = coordinate_count()
    return [
        F.count("*").alias("total"),
        F.count_if(num_coordinates == 0).alias("no_location"),
        F.count_if(num_coordinates == 1).alias("one_coordinate"),
        F.count_if(num_coordinates == 2).alias("eligible"),
        F.count_if((num_coordinates == 2) & ~matched).alias("failed"),
    ]


def with_failure_rate(
    counts: DataFrame, max_rate: float = municipality.MAX_JOIN_FAILURE_RATE
) -> DataFrame:
    """Add ``failure_rate`` (``failed / eligible``) and ``breached`` (rate above ``max_rate``)."""
    rate = F.try_divide("failed", "eligible")
    breached = F.coalesce(rate > max_rate, F.lit(False))
    return counts.withColumns({"failure_rate": rate, "breached": breached})
