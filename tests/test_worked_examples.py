"""End-to-end job tests on small datasets with hand-computed expected results."""

import json
import math

from civicgrid.plans import catchment, geography, indexing, reports, validation, wind
from civicgrid.sources import store
from tests.support import assert_rows, box, make_request, ring, parse_utc, write_tables


def place(lon: float | None, lat: float | None = -26.5) -> dict:
    return {"longitude": lon, "latitude": lat}


def test_directorate_map_abbreviates_names_and_groups_under_40_cells_as_other(
    spark, tmp_path
):
    top_directorates = ["WATER AND WASTE MANAGEMENT"] * 40 + ["ENERGY"] * 39
    cells = [
        (f"c{n}", None, None, [[box(17 + n / 16, -27, 17 + (n + 1) / 16, -26)[:-1]]])
        for n in range(80)
    ]
    requests = [
        make_request(f"{n}-{i}", directorate=name, **place(17.01 + n / 16))
        for n, top_directorate in enumerate(top_directorates)
        for i, name in enumerate([top_directorate] * (20 if n == 0 else 2) + ["ARTS"])
    ]
    hexagons = [*cells, ("bare", None, None, [[[]]])]
    input_dir = write_tables(tmp_path, service_requests=requests, hex_polygons=hexagons)
    expected = [("c0", "WATER & WASTE MAN", 20, 21, 40, 2)]
    expected += [(f"c{n}", "WATER & WASTE MAN", 2, 3, 40, 1) for n in range(1, 40)]
    expected += [(f"c{n}", "Other", 2, 3, 39, 1) for n in range(40, 79)]
    expected += [(name, None, None, None, None, None) for name in ("c79", "bare")]
    assert_rows(reports.hex_directorate_map(spark, input_dir), expected)

    layer_df = reports.export_directorate_map(spark, input_dir)
    assert_rows(layer_df.select(layer_df.columns[:6]), expected)
    geometries = {row.hex_index: row[6:] for row in layer_df.collect()}
    vertices = [[17, -27], [17.0625, -27], [17.0625, -26], [17, -26], [17, -27]]
    assert json.loads(geometries["c0"][0]) == {
        "type": "MultiPolygon",
        "coordinates": [[vertices]],
    }
    assert geometries["c0"][1:] == (4, 17, -27, 17.0625, -26)
    assert geometries["bare"] == (None, 0, None, None, None, None)


def test_layer_profiles(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        hex_polygons=[
            ("a", 0, 0, [[box(0, 1, 2, 3)]]),
            ("b", 0, 0, [[box(-1, 2, 1, 5)]]),
        ],
        suburbs=[(1, None, None, [[box(0, 0, 1, 1)], [ring((7, 8), (math.nan, 99))]])],
        service_requests=[
            make_request("1", **place(20, -27)),
            make_request("2", **place(21, -25)),
        ],
    )
    profiles = geography.layer_profiles(spark, input_dir).collect()
    bounding_boxes = {
        row[0]: (row.min_x, row.min_y, row.max_x, row.max_y) for row in profiles
    }
    assert bounding_boxes == {
        "hex_polygons": (-1, 1, 2, 5),
        "suburbs": (0, 0, 7, 8),
        "travel_areas": (None, None, None, None),
        "service_requests": (20, -27, 21, -25),
    }


def test_sample_expands_to_all_requests_in_sampled_suburbs(spark, tmp_path):
    locations = [
        ("A", 20.5),
        (None, 20.5),
        ("A", 22.0),
        (None, 22.0),
        ("B", 22.0),
        ("A", None),
    ]
    input_dir = write_tables(
        tmp_path,
        service_requests=[
            make_request(str(n), official_suburb=name, **place(lon))
            for n, (name, lon) in enumerate(locations)
        ],
        suburbs=[(1, "HOME", None, None)],
        travel_areas=[
            (1, 1, 0, 1, [[box(20, -27, 21, -26)]]),
            (2, 1, 1, 2, [[box(0, -50, 50, 0)]]),
        ],
    )
    result_df = catchment.expand_to_touched_suburbs(spark, input_dir, "HOME")
    expected = [("0", True), ("1", True), ("2", False), ("3", False)]
    assert_rows(result_df.select("notification_number", "in_sample"), expected)


def test_column_drift_and_profile(spark, tmp_path):
    source = [
        make_request(str(n), code=code)
        for n, code in enumerate([None, "a", " a ", "", "a"])
    ]
    copy = [
        make_request(str(n), code=code)
        for n, code in [(0, "x"), (1, None), (2, "a"), (2, " a ")]
    ]
    input_dir = write_tables(tmp_path, service_requests=source, request_copy=copy)
    drift_df = validation.request_column_drift(spark, input_dir)
    assert_rows(drift_df.filter("column_name = 'code'"), [("code", 4, 1, 1, 1)])
    assert drift_df.filter("null_in_source + null_in_copy + changed = 0").count() == 13
    profile_df = validation.request_column_profile(spark, input_dir).filter(
        "column_name = 'code'"
    )
    assert_rows(profile_df, [("code", 5, 1, 3, 1, 1, 3)])


def test_backlog_carries_forward_on_days_without_activity(spark, tmp_path):
    requests = [
        make_request(
            "1",
            "2024-01-01 23:00",
            directorate="A",
            completion_timestamp=parse_utc("2024-01-03"),
        ),
        make_request("2", "2024-01-01 01:00", directorate="A"),
        make_request("3", "2024-01-03 05:00", directorate="A"),
        make_request("4", None, directorate="A"),
    ]
    backlog_df = reports.open_backlog_daily(
        spark, write_tables(tmp_path, service_requests=requests)
    )
    daily_counts = [(2, 0, 2), (0, 0, 2), (1, 1, 2)]
    assert_rows(
        backlog_df,
        [
            ("A", parse_utc(f"2024-01-0{n}").date(), *counts)
            for n, counts in enumerate(daily_counts, 1)
        ],
    )


def test_sheet_header_normalisation_and_wind_fingerprint_risk(spark, tmp_path):
    readings = [
        ("1:00", "90", "2"),
        ("2:00", "90", "2"),
        ("3:00", "90", "3"),
        ("7:00", "90", "3"),
    ]
    sheet = [("s", 3, ["Date & Time", "Far Hill", "Far Hill"])]
    sheet += [
        ("s", 4 + n, [f"1/1/2024 {hour}", *values])
        for n, (hour, *values) in enumerate(readings)
    ]
    input_dir = write_tables(tmp_path, wind_sheets=sheet)
    headers_df = wind.normalise_sheet_headers(spark, input_dir).select(
        "column_no", "clean_name"
    )
    assert_rows(headers_df, [(1, "date_time"), (2, "far_hill"), (3, "far_hill_2")])
    assert_rows(wind.wind_fingerprint_risk(spark, input_dir), [("FAR HILL", 4, 0, 2)])


def test_unreconciled_requests_include_cell_id(spark, tmp_path):
    requests = [
        make_request("lost", **place(20.5)),
        make_request("edited", code="a"),
        make_request("same"),
    ]
    copy = [
        make_request("edited", code="b"),
        make_request("same"),
        *[make_request("moved", **place(0.0))] * 2,
    ]
    input_dir = write_tables(
        tmp_path,
        service_requests=[*requests, make_request("moved")],
        request_copy=copy,
        hex_polygons=[("west", 0, 0, [[box(20, -27, 21, -26)]])],
    )
    expected = [
        ("lost", "west", "polygon", 0, "missing", None),
        ("edited", "0", "no_location", 1, "other_columns", "0"),
        ("moved", "0", "no_location", 2, "cell", None),
    ]
    assert_rows(
        indexing.reconcile_request_cells(spark, input_dir).drop(*place(0)), expected
    )
    indexing.index_service_requests(spark, input_dir, f"{tmp_path}/out")
    unreconciled_df = store.read_published_table(
        spark, f"{tmp_path}/out/unreconciled_requests"
    )
    assert_rows(
        unreconciled_df.select("notification_number", "h3_level8_index"),
        (row[:2] for row in expected),
    )
