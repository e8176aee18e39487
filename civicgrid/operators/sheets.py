"""Parse wide-format wind spreadsheets into typed readings.

Input rows have ``sheet_name``, ``row_no`` (1-based) and ``cells``. The header follows two title
rows. The first column holds the timestamp; each station then has two columns, direction and speed.
Layouts vary between sheets, so headers are treated as data and joined to their sheet's rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.numbers import finite, parse_decimal
from civicgrid.functions.text import normalise_name, snake_case
from civicgrid.functions.times import parse_day_first_parts, timestamp_from_parts
from civicgrid.municipality import WIND_CLOCK_ZONE
from civicgrid.operators.relational import (
    broadcast_if_small,
    with_columns_evaluated_once,
    get_latest_rows,
)

HEADER_ROW = 3
WIND_COLUMNS = ("wind_dir_deg", "wind_speed_m_sec")

# Among duplicate readings for a station and timestamp, the last in this order is the correction.
SHEET_ORDER = ("sheet_name", "row_no", "column_no")


def normalise_headers(sheets: DataFrame) -> DataFrame:
    """Return each header cell's ``column_no``, ``raw_name`` and snake-case ``clean_name``.

    Duplicate names within a sheet are suffixed with ``_2``, ``_3`` and so on.
    """
    cells = _get_header_rows(sheets).select(
        "sheet_name", F.posexplode("cells").alias("at", "raw_name")
    )
    normalised = cells.withColumn("name", snake_case(F.col("raw_name")))
    occurrence = F.row_number().over(
        Window.partitionBy("sheet_name", "name").orderBy("at")
    )
    return normalised.select(
        "sheet_name",
        (F.col("at") + 1).alias("column_no"),
        "raw_name",
        F.concat_ws("_", "name", F.when(occurrence > 1, occurrence)).alias(
            "clean_name"
        ),
    )


def detect_station_layouts(sheets: DataFrame) -> DataFrame:
    """Return each sheet's ``layout``: every named station and its two column numbers."""

    def build_entry(cell: Column, index: Column) -> Column:
        return _station_columns(normalise_name(cell), index + 1, index + 2)

    def is_station_start(entry: Column) -> Column:
        return (entry["column_no"] % 2 == 0) & (entry["station"] != "")

    layout = F.filter(F.transform("cells", build_entry), is_station_start)
    return broadcast_if_small(
        _get_header_rows(sheets).select("sheet_name", layout.alias("layout"))
    )


def find_station_layout(sheets: DataFrame, substring: str) -> DataFrame:
    """Return the ``layout`` of sheets where exactly two headers contain ``substring``, ignoring case."""

    def column_no_if_match(cell: Column, index: Column) -> Column:
        return F.when(
            (index > 0) & F.lower(cell).contains(substring.lower()), index + 1
        )

    matches = with_columns_evaluated_once(
        _get_header_rows(sheets),
        at=F.array_compact(F.transform("cells", column_no_if_match)),
    )
    entry = _station_columns(F.lit(substring), F.get("at", 0), F.get("at", 1))
    layouts = matches.filter("size(at) = 2").select(
        "sheet_name", F.array(entry).alias("layout")
    )
    return broadcast_if_small(layouts)


def parse_sheet_readings(
    sheets: DataFrame, layouts: DataFrame, zone: str = WIND_CLOCK_ZONE
) -> DataFrame:
    """Unpivot each sheet row with a valid timestamp into one reading per station in ``layouts``.

    Cells that are not decimal numbers become null. ``zone`` is the sheets' time zone.
    """
    data_rows = sheets.filter(F.col("row_no") > HEADER_ROW).join(layouts, "sheet_name")
    with_parts = with_columns_evaluated_once(
        data_rows, parts=parse_day_first_parts(F.get("cells", 0))
    )
    timestamped = with_columns_evaluated_once(
        with_parts, date_time=timestamp_from_parts(F.col("parts"), zone)
    )
    station_rows = timestamped.filter("date_time IS NOT NULL").select(
        "*", F.inline("layout")
    )
    parsed = with_columns_evaluated_once(
        station_rows,
        wind_dir_deg=parse_decimal(F.try_element_at("cells", "column_no")),
        wind_speed_m_sec=parse_decimal(F.try_element_at("cells", "speed_column_no")),
    )
    wind_cols = (finite(name).alias(name) for name in WIND_COLUMNS)
    return parsed.select(*SHEET_ORDER, "station", "date_time", *wind_cols)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the last reading in sheet order per station and timestamp, even if its values are null."""
    return get_latest_rows(readings, ["date_time", "station"], SHEET_ORDER)


def _get_header_rows(sheets: DataFrame) -> DataFrame:
    return sheets.filter(F.col("row_no") == HEADER_ROW)


def _station_columns(
    station: Column, direction_col_no: Column, speed_col_no: Column
) -> Column:
    return F.struct(
        station.alias("station"),
        direction_col_no.alias("column_no"),
        speed_col_no.alias("speed_column_no"),
    )
