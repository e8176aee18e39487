"""Tests for streaming jobs, including restarting after a mid-batch failure with new input."""

import contextlib
import functools
import gzip
import itertools
import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from civicgrid.operators.containment import index_polygons
from civicgrid.sources import store
from civicgrid.sources.keyed_table import KeyedTable
from civicgrid.sources.tables import SCHEMAS, read_table_stream
from civicgrid.streaming import arrivals, updates, wind
from tests.support import (
    CSV_HEADER,
    make_arrow_table,
    assert_rows,
    box,
    make_csv_line,
    make_dataframe,
    layer,
    make_request,
    count_shuffled_rows,
    parse_utc,
    version,
)

WEST = {"longitude": 20.5, "latitude": -26.5}
EAST = {"longitude": 21.5, "latitude": -26.5}
OUT_OF_BOUNDS = {"longitude": 0.0, "latitude": 0.0}

FIRST_BATCH = [
    make_request("1", "2024-06-01 07:00", **WEST),
    make_request("2", "2024-06-01 08:00", **OUT_OF_BOUNDS),
]
SECOND_BATCH = [
    make_request("3", "2024-06-01 06:00", **WEST),
    make_request("4", None, **EAST),
]
LATE_BATCH = [
    make_request("5", "2020-01-01 23:00", **EAST),
    make_request("6", "2024-06-01 09:00"),
]


def backdate(path):
    """Set each file's mtime a month earlier than the previous one to simulate a copied backfill."""
    mtime = time.time() - 30 * 86_400 * len(os.listdir(path.parent))
    os.utime(path, (mtime, mtime))


class LandingZone:
    """A streaming source directory that receives Parquet batches for one table."""

    def __init__(self, spark, folder, table):
        self.folder = folder / table
        self.table = table
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(self.folder), table)

    def add(self, records):
        staging_path = self.folder / "_arriving"
        pq.write_table(make_arrow_table(records, SCHEMAS[self.table]), staging_path)
        backdate(staging_path.rename(self.folder / f"{next(self.numbers)}.parquet"))


@pytest.fixture(scope="module")
def cells(spark):
    squares = [[[box(20, -27, 21, -26)]], [[box(21, -27, 22, -26)]]]
    return index_polygons(layer(spark, squares), "id")


@pytest.fixture
def feed(monkeypatch):
    """Run a job after each of three batches, failing the second run just after its first write."""
    new_version = store.new_version

    @contextlib.contextmanager
    def publish_then_fail(*args, **kwargs):
        with new_version(*args, **kwargs) as folder:
            yield folder
        raise InterruptedError

    def run(job, add_batch, first_batch, second_batch, third_batch):
        add_batch(first_batch)
        job()
        add_batch(second_batch)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(store, "new_version", publish_then_fail)
            job()
        add_batch(third_batch)
        return job()

    return run


@pytest.fixture
def feed_requests(spark, tmp_path, feed):
    landing = LandingZone(spark, tmp_path, "service_requests")

    def run(job, *static_inputs):
        bound_job = functools.partial(
            job, landing.stream, *static_inputs, str(tmp_path)
        )
        return feed(bound_job, landing.add, FIRST_BATCH, SECOND_BATCH, LATE_BATCH)

    return run


def test_indexes_requests_and_records_join_failures(
    spark, tmp_path, feed_requests, cells
):
    indexed_df = feed_requests(arrivals.index_requests, cells)
    match_kinds = [
        "polygon",
        "outside_region",
        "polygon",
        "polygon",
        "polygon",
        "no_location",
    ]
    assert_rows(
        indexed_df.select("notification_number", "match_kind"),
        zip("123456", match_kinds),
    )
    failed_df = store.read_batches(
        spark, f"{tmp_path}/failed_arrivals", "notification_number string"
    )
    assert_rows(failed_df, [("2",)])


def test_processing_time_trigger_runs_until_stopped(spark, tmp_path, cells):
    landing = LandingZone(spark, tmp_path, "service_requests")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            arrivals.index_requests, landing.stream, cells, str(tmp_path), "1 second"
        )
        while not (future.done() or spark.streams.active):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for batch in (FIRST_BATCH, SECOND_BATCH):
                    landing.add(batch)
                    # The first call may return based on a listing started before the file arrived.
                    query.processAllAvailable()
                    query.processAllAvailable()
            finally:
                query.stop()
    assert future.result().count() == len(FIRST_BATCH + SECOND_BATCH)


def test_windowed_counts_with_overlapping_polygons(spark, feed_requests):
    west = box(20, -27, 21, -26)
    near_miss = box(20, -27, 21, -26.7)
    shapes = [[[ring]] for ring in (near_miss, west, box(-170, -80, 170, -20), west)]
    counts_df = feed_requests(
        arrivals.count_by_hexagon, index_polygons(layer(spark, shapes), "id")
    )
    expected = [
        (1, parse_utc("2024-06-01 06:00"), 2, parse_utc("2024-06-01 07:00")),
        (2, parse_utc("2020-01-01 18:00"), 1, parse_utc("2020-01-01 23:00")),
    ]
    assert_rows(counts_df, expected)


def test_monitor_reports_daily_join_failure_rate(feed_requests, cells, caplog):
    expected = [
        (parse_utc("2024-06-01").date(), 4, 3, 1, 1 / 3, True),
        (parse_utc("2020-01-01").date(), 1, 1, 0, 0.0, False),
        (None, 1, 1, 0, 0.0, False),
    ]
    assert_rows(feed_requests(arrivals.monitor_join_failures, cells), expected)
    assert any(
        r.levelno == logging.ERROR and "2024-06-01" in r.message for r in caplog.records
    )


def test_monitor_logs_every_day_over_failure_threshold(spark, tmp_path, cells, caplog):
    landing = LandingZone(spark, tmp_path, "service_requests")
    days = ("2024-03-01", "2024-03-02")
    landing.add([make_request(day, day, **OUT_OF_BOUNDS) for day in days])
    arrivals.monitor_join_failures(landing.stream, cells, str(tmp_path))
    assert all(day in caplog.text for day in days)


def test_release_enriches_and_pseudonymises_requests(spark, feed_requests):
    area_index = index_polygons(layer(spark, [[[box(20, -27, 22, -26)]]] * 2), "id")
    schema = "date_time timestamp, wind_dir_deg double, wind_speed_m_sec double"
    wind_means_df = make_dataframe(
        spark, [(parse_utc("2024-06-01 06:00"), 90.0, 2.0)], schema
    )
    released_df = feed_requests(
        functools.partial(arrivals.extend_release, secret="made up"),
        area_index,
        wind_means_df,
    )
    expected = [(parse_utc("2024-06-01 06:00"), 2.0)] * 2
    expected += [(None, None), (parse_utc("2020-01-01 18:00"), None)]
    assert_rows(
        released_df.select("creation_timestamp_6h", "wind_speed_m_sec"), expected
    )
    assert "notification_number" not in released_df.columns
    assert_rows(released_df.selectExpr("length(hash_id)").distinct(), [(16,)])


def test_ingests_request_files_exactly_once(spark, tmp_path, feed):
    (tmp_path / "in").mkdir()
    valid_line = make_csv_line(creation_timestamp="2024-01-01 02:00:00+02:00")

    def add_file(file_spec):
        name, *lines = file_spec
        text = "\n".join([CSV_HEADER, *lines])
        (tmp_path / "in" / f"{name}.gz").write_bytes(gzip.compress(text.encode()))
        backdate(tmp_path / "in" / f"{name}.gz")

    def run_job():
        return arrivals.ingest_request_files(spark, f"{tmp_path}/in", str(tmp_path))

    report_df = feed(
        run_job,
        add_file,
        ["a", "too short"],
        ["b", valid_line, "", valid_line, "too short"],
        ["c"],
    )
    midnight = parse_utc("2024-01-01")
    assert_rows(report_df, [("a", 0, 1, None, None), ("b", 2, 1, midnight, midnight)])
    assert (
        store.read_batches(spark, f"{tmp_path}/requests", "file_name string").count()
        == 2
    )


def test_latest_state_handles_duplicate_and_late_updates(spark, tmp_path, feed):
    landing = LandingZone(spark, tmp_path, "request_updates")
    latest = version(3, "a", 5)
    tied = version(2, "a", 5, code="x")
    stale = version(9, "a", 1, code="y")

    def run_job():
        return updates.track_latest_state(landing.stream, str(tmp_path))

    state_df = feed(
        run_job, landing.add, [tied, tied], [latest, version(4, "b", 1)], [stale, tied]
    )
    actual_df = state_df.select("notification_number", "code", "update_id", "versions")
    assert_rows(actual_df, [("a", None, 3, 3), ("b", None, 4, 1)])


def test_refreshed_counts_reflect_latest_updates(spark, tmp_path, feed, cells):
    landing = LandingZone(spark, tmp_path, "request_updates")
    export_df = make_dataframe(
        spark,
        [make_request("a", **WEST), make_request("b", **WEST)],
        "service_requests",
    )
    first_batch = [version(1, "a", 2, directorate="passing", **EAST)]
    second_batch = [
        version(2, "a", 3, directorate="final", **EAST),
        version(3, "new", 1, **WEST),
    ]
    third_batch = [
        *first_batch,
        version(4, "b", 1, **OUT_OF_BOUNDS),
        version(5, "a", 1, **WEST),
    ]

    def run_job():
        return updates.refresh_counts(export_df, landing.stream, cells, str(tmp_path))

    assert_rows(
        feed(run_job, landing.add, first_batch, second_batch, third_batch),
        [(0, None, 2, 1), (1, "final", 0, 1)],
    )


def test_wind_enrichment_handles_late_data_and_corrections(spark, tmp_path, feed):
    request_source = LandingZone(spark, tmp_path, "service_requests")
    wind_source = LandingZone(spark, tmp_path, "wind_sheets")
    headers_df = make_dataframe(
        spark, [("s", 3, ["Date", "Hill", "Hill"])], "wind_sheets"
    )

    def make_request_at(request_id, hour):
        return make_request(
            request_id, f"2024-01-01 0{hour}:30", official_suburb=" hill "
        )

    def make_reading(row_no, hour, speed):
        return ("s", row_no, [f"1/1/2024 {hour}:00", "90", speed])

    def add_batches(batches):
        request_source.add(batches[0])
        wind_source.add(batches[1])

    def run_job():
        return wind.enrich_with_wind(
            request_source.stream, wind_source.stream, headers_df, str(tmp_path)
        )

    first_batch = [
        make_request_at("early", 1),
        make_request_at("revised", 2),
        make_request_at("never", 9),
    ], [make_reading(5, 2, "2")]
    second_batch = [make_request("no suburb", "2024-01-01 01:00")], [
        make_reading(8, 1, "1"),
        make_reading(9, 2, "NoData"),
    ]
    third_batch = [make_request_at("late", 1)], [make_reading(4, 1, "7")]
    enriched_df = feed(run_job, add_batches, first_batch, second_batch, third_batch)
    expected = [("early", 1.0), ("revised", None), ("late", 1.0)]
    assert_rows(enriched_df.select("notification_number", "wind_speed_m_sec"), expected)


def test_wind_enrichment_reads_only_affected_week_partitions(spark, tmp_path):
    request_source = LandingZone(spark, tmp_path, "service_requests")
    wind_source = LandingZone(spark, tmp_path, "wind_sheets")
    headers_df = make_dataframe(
        spark, [("s", 3, ["Date", "Hill", "Hill"])], "wind_sheets"
    )

    def run_batch(month: int):
        request_source.add(
            [
                make_request(
                    str(month), f"2024-0{month}-01 01:30", official_suburb="HILL"
                )
            ]
        )
        wind_source.add([("s", 3 + month, [f"1/{month}/2024 1:00", "90", str(month)])])
        return wind.enrich_with_wind(
            request_source.stream, wind_source.stream, headers_df, str(tmp_path)
        )

    run_batch(1)
    # Deliberately corrupt January's join state so that any batch that reads it fails.
    january_files = list(tmp_path.glob("station_*/**/*.parquet"))
    for file in january_files:
        file.write_bytes(b"unreadable")
    assert len(january_files) == 2
    assert_rows(run_batch(6).select("wind_speed_m_sec"), [(1.0,), (6.0,)])


def test_wind_enrichment_shuffles_only_readings_matching_requests(
    spark, tmp_path, monkeypatch
):
    request_source = LandingZone(spark, tmp_path, "service_requests")
    wind_source = LandingZone(spark, tmp_path, "wind_sheets")
    station_names = [f"Hill {n // 2}" for n in range(200)]
    headers_df = make_dataframe(
        spark, [(sheet, 3, ["Date", *station_names]) for sheet in "abc"], "wind_sheets"
    )
    materialise = store.materialise
    upsert = KeyedTable.upsert
    shuffle_row_counts = []

    def record_shuffle(df):
        shuffle_row_counts.append(count_shuffled_rows(df))
        return df

    def run_batch(sheet: str, speed: int):
        request_source.add(
            [make_request(sheet, f"2024-01-01 0{speed}:30", official_suburb="Hill 7")]
        )
        values = ["90", str(speed)] * 100
        wind_source.add(
            [(sheet, 4 + hour, [f"1/1/2024 {hour}:00", *values]) for hour in range(24)]
        )
        enriched_df = wind.enrich_with_wind(
            request_source.stream, wind_source.stream, headers_df, str(tmp_path)
        )
        return enriched_df.select("notification_number", "wind_speed_m_sec")

    run_batch("b", 2)
    monkeypatch.setattr(
        store, "materialise", lambda df: materialise(record_shuffle(df))
    )
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda self, df, n: upsert(self, record_shuffle(df), n)
    )
    assert_rows(run_batch("a", 1), [("a", 2.0), ("b", 2.0)])
    assert_rows(run_batch("c", 3), [("a", 3.0), ("b", 3.0), ("c", 3.0)])
    # Each batch contains 2,400 readings.
    assert 0 < sum(shuffle_row_counts) < 100
