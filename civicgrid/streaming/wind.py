"""Join streaming requests with streaming wind readings, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.functions.text import normalise_name
from civicgrid.functions.times import floor_hours, is_on_the_hour, weeks_since_epoch
from civicgrid.operators import sheets
from civicgrid.operators.relational import (
    filter_by_sample_keys,
    null_safe_join,
    prefilter_by_keys,
)
from civicgrid.sources import store
from civicgrid.sources.keyed_table import KeyedTable
from civicgrid.streaming.runner import run_stream

REQUEST_KEY = ["notification_number"]
HOUR_KEY = ["station", "date_time"]
ENRICHED_SCHEMA = (
    "notification_number string, station string, creation_hour timestamp, "
    "wind_dir_deg double, wind_speed_m_sec double"
)


def enrich_with_wind(
    requests: DataFrame,
    sheet_rows: DataFrame,
    headers: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``requests_with_wind``: requests joined to readings on suburb and creation hour.

    ``headers`` is a static table of the sheets' header rows. A corrected reading also updates
    previously matched requests.

    A stream-stream join would match each request to every correction for its hour and keep both
    sides in state indefinitely. Instead, both are persisted in tables, with one reading per station
    and hour. The tables are partitioned by week, and each batch reads only the weeks it covers. A
    reading is shuffled once on write, and again only if it may match a request.
    """
    spark = requests.sparkSession
    layouts = store.materialise(sheets.detect_station_layouts(headers))
    stations = layouts.select(F.explode("layout.station").alias("station"))
    new_readings = sheets.parse_sheet_readings(sheet_rows, layouts).filter(
        is_on_the_hour("date_time")
    )
    new_requests = requests.dropna(subset=["creation_timestamp"]).select(
        normalise_name("official_suburb").alias("station"),
        floor_hours("creation_timestamp").alias("date_time"),
        "notification_number",
    )
    new_requests = filter_by_sample_keys(new_requests, stations, "station")

    def build_weekly_table(
        name: str,
        keys: list[str],
        schema: str,
        time_col: str = "date_time",
        order: Sequence[str] = (),
    ) -> KeyedTable:
        path = f"{output_dir}/{name}"
        return KeyedTable(
            spark, path, keys, schema, weeks_since_epoch(time_col), precedence=order
        )

    requests_table = build_weekly_table(
        "station_requests", REQUEST_KEY, new_requests.schema.toDDL()
    )
    readings_table = build_weekly_table(
        "station_hours", HOUR_KEY, new_readings.schema.toDDL(), order=sheets.SHEET_ORDER
    )
    enriched_table = build_weekly_table(
        "requests_with_wind", REQUEST_KEY, ENRICHED_SCHEMA, "creation_hour"
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = store.materialise(batch_df)
        is_request = F.col("notification_number").isNotNull()
        batch_requests = batch_df.filter(is_request).select(*new_requests.columns)
        batch_readings = batch_df.filter(~is_request).select(*new_readings.columns)
        stored_requests = requests_table.read(before=batch_id, near=batch_readings)
        requests_to_update = stored_requests.join(
            prefilter_by_keys(batch_readings, stored_requests, HOUR_KEY),
            HOUR_KEY,
            "left_semi",
        )
        affected_requests = store.materialise(
            batch_requests.unionByName(requests_to_update)
        )
        stored_readings = readings_table.candidates(
            before=batch_id, near=affected_requests
        )
        latest_readings = sheets.deduplicate_readings(
            prefilter_by_keys(
                batch_readings.unionByName(stored_readings), affected_requests, HOUR_KEY
            )
        )
        enriched = null_safe_join(
            affected_requests, latest_readings, HOUR_KEY, "inner"
        ).selectExpr(
            "notification_number",
            "station",
            "date_time AS creation_hour",
            *sheets.WIND_COLUMNS,
        )
        requests_table.upsert(batch_requests, batch_id)
        readings_table.upsert(batch_readings, batch_id)
        enriched_table.upsert(enriched, batch_id)

    combined_stream = new_requests.unionByName(new_readings, allowMissingColumns=True)
    run_stream(combined_stream, enrich_batch, enriched_table.path, every)
    return enriched_table.read()
