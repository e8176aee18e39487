"""Tests for file readers and writers. All input files, including corrupt ones, are synthetic."""

import gzip
import io
import json
import os
import struct
import zipfile

import pytest

from civicgrid.plans import hex_layer, ingest
from civicgrid.sources import geojson, request_csv, store
from tests.support import (
    CSV_HEADER,
    assert_rows,
    box,
    make_csv_line,
    make_dataframe,
    rows,
    parse_utc,
)


def make_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_shapefile(suburbs: list[tuple[str, list]], projection: str) -> bytes:
    shp = bytes(100)
    dbf = struct.pack("<4xIHH20x", len(suburbs), 97, 26)
    dbf += struct.pack("<11s5xB15x11s5xB15x", b"OBJECTID", 5, b"OFC_SBRB_N", 20) + b"\r"
    for record_no, (name, rings) in enumerate(suburbs, 1):
        coords = [v[axis] for ring in rings for v in ring for axis in "xy"]
        ring_offsets = [sum(map(len, rings[:n])) for n in range(len(rings))]
        record_format = f"<i32x2i{len(rings)}i{len(coords)}d"
        body = struct.pack(
            record_format, 5, len(rings), len(coords) // 2, *ring_offsets, *coords
        )
        body = body if rings else bytes(4)
        shp += struct.pack(">2i", record_no, len(body) // 2) + body
        dbf += f" {record_no:5}".encode() + name.encode().ljust(20)
    return make_zip(
        {"in/a.SHP": shp, "in/a.dbf": dbf, "in/a.prj": projection, "in/._a.shp": "junk"}
    )


def make_workbook(*sheets: str) -> bytes:
    namespaces = " ".join(
        f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
        for name in ("office", "table", "text")
    )
    tables = "".join(f"<table:table>{sheet}</table:table>" for sheet in sheets)
    return make_zip(
        {"content.xml": f"<office:body {namespaces}>{tables}</office:body>"}
    )


def row(*cells: str, times: int = 1) -> str:
    attributes = f'table:number-rows-repeated="{times}"'
    return f"<table:table-row {attributes}>{''.join(cells)}</table:table-row>"


def cell(text: str = "", times: int = 1, value: str = "") -> str:
    attributes = f'table:number-columns-repeated="{times}" office:value="{value}"'
    return f"<table:table-cell {attributes}><text:p>{text}</text:p></table:table-cell>"


def feature(index, resolution, geometry) -> dict:
    return {
        "geometry": geometry,
        "properties": {"index": index, "resolution": resolution},
    }


def test_csv_lines_are_parsed_or_rejected_with_line_number(spark, tmp_path):
    invalid_lines = [
        ("field_count", make_csv_line() + ","),
        ("field_count", make_csv_line()[:-1]),
        ("field_count", "  "),
        ("field_count", make_csv_line(code='"never closed')),
        ("missing_key", make_csv_line(notification_number=" NA ", latitude="x")),
        (
            "bad_time",
            make_csv_line(completion_timestamp="2024-02-30 00:00:00", latitude="x"),
        ),
        ("bad_time", CSV_HEADER),
        ("bad_number", make_csv_line(latitude='"1,5"')),
        ("bad_number", make_csv_line(reference_number="Infinity")),
    ]
    valid_line = "#" + make_csv_line(
        notification_number=" 007 ",
        reference_number="12.0",
        creation_timestamp="2024-01-01T02:00:00+02:00",
        code='"say ""hi"", Zoë\\"',
        cause_code="None",
        latitude="NaN",
    )
    lines = [
        CSV_HEADER,
        *(line for _, line in invalid_lines),
        "",
        valid_line,
        valid_line,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a b+c.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (tmp_path / "in/headless.csv").write_text(valid_line)

    for _ in range(2):
        ingest.load_request_csv(spark, f"{tmp_path}/in", str(tmp_path))
    loaded_df = store.read_published_table(spark, f"{tmp_path}/requests")
    assert_rows(
        loaded_df.select(*loaded_df.columns[:4], "code", "cause_code", "latitude"),
        [
            (
                "a b+c.csv",
                "007",
                12.0,
                parse_utc("2024-01-01"),
                'say "hi", Zoë\\',
                "None",
                None,
            )
        ]
        * 2,
    )
    assert_rows(
        store.read_published_table(spark, f"{tmp_path}/rejected_lines"),
        [
            ("a b+c.csv", line_no, *reject)
            for line_no, reject in enumerate(invalid_lines, 2)
        ],
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in "ab":
        (tmp_path / name).write_text("\n".join(str(n) for n in range(1, 301)))
    expected = [(name, n, str(n)) for name in "ab" for n in range(1, 301)]
    assert_rows(request_csv.read_lines(spark, str(tmp_path)), expected)


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    labels = [
        "007",
        None,
        "",
        " padded ",
        'a,"b"\\',
        "two\nlines",
        "cr\rlf\r\n",
        "NA",
        "Zoë",
        "#",
    ]
    records = [
        (text, parse_utc("2024-01-01 00:00:01.5"), 0.1 + 0.2, "q") for text in labels
    ]
    df = make_dataframe(
        spark, records, "label string, t timestamp, x double, part string"
    )
    request_csv.write_export(df, f"{tmp_path}/out", "part")
    assert list(tmp_path.glob("out/part=q/*.csv.gz"))
    assert_rows(
        request_csv.read_export(spark, f"{tmp_path}/out", df.schema), records, 0
    )


def test_geojson_ingest_loads_features_and_reports_malformed_files(spark, tmp_path):
    triangle = [[[0, 0], [1.5, 0, 99], [0, 2e0], [0, 0]]]
    features = [
        feature("a", 8, {"type": "Polygon", "coordinates": triangle}),
        feature(
            "b", 8.0, {"coordinates": [triangle, triangle], "type": "MultiPolygon"}
        ),
        feature(None, 8, None),
        feature("text", "8", {"type": "Point", "coordinates": [1, 2]}),
        feature("fraction", 8.5, None),
        {"properties": []},
        None,
    ]
    valid_json = json.dumps({"features": features}, indent=1)
    malformed_files = {
        "cut": valid_json[:-1],
        "no bytes": "",
        "trailing": valid_json + " x",
        "one brace too many": valid_json + "}",
        "quotes": valid_json.replace('"', "'"),
    }
    (tmp_path / "in").mkdir()
    for name, text in {
        "whole": valid_json,
        "none": '{"features": []}',
        **malformed_files,
    }.items():
        (tmp_path / "in" / name).write_text(text)
    documents_df = geojson.read_documents(spark, f"{tmp_path}/in")

    empty_geometry_stats = (0, 0, None, None, None, None)
    assert_rows(
        hex_layer.load_features(documents_df, str(tmp_path)),
        [
            ("whole", 1, "a", 8, 1, 4, 0.0, 0.0, 1.5, 2.0),
            ("whole", 2, "b", 8, 2, 8, 0.0, 0.0, 1.5, 2.0),
            ("whole", 3, None, 8, *empty_geometry_stats),
            ("whole", 4, "text", None, *empty_geometry_stats),
            ("whole", 5, "fraction", None, *empty_geometry_stats),
            ("whole", 6, None, None, *empty_geometry_stats),
            ("whole", 7, None, None, *empty_geometry_stats),
        ],
    )
    assert list(tmp_path.glob("hex_features/*/resolution=8"))

    reference_df = make_dataframe(spark, [("a",), ("z",)], "hex_index string")
    extracted_df = hex_layer.extract_layer(documents_df, reference_df, str(tmp_path))
    assert_rows(
        extracted_df.select("hex_index", "geometry_type", "vertex_count", "in_trusted"),
        [
            ("a", "Polygon", 4, True),
            ("b", "MultiPolygon", 8, False),
            (None, None, 0, False),
        ],
    )
    unreadable_df = store.read_published_table(
        spark, f"{tmp_path}/unreadable_documents"
    )
    assert {name for name, _ in rows(unreadable_df)} == set(malformed_files)
    lines = "".join(
        part.read_text() for part in tmp_path.glob("hex_layer/*/*.json")
    ).splitlines()
    assert [list(json.loads(line)) for line in lines] == [
        ["type", "properties", "geometry"]
    ] * 3


def test_malformed_feature_does_not_affect_valid_features(spark):
    duplicate_keys = '"n": 1, "n": 2'
    square = f'{{"type": "Polygon", {duplicate_keys}, "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]}}'
    raw_features = [
        f'{{"properties": {{"index": "a", "resolution": 8, {duplicate_keys}}}, "geometry": {square}}}',
        "42",
        '{"properties": {"index": "b", "resolution": 8e0}, "geometry": 7}',
    ]
    documents_df = make_dataframe(
        spark, [("f", f'{{"features": [{", ".join(raw_features)}]}}')], "hex_documents"
    )
    features_df = geojson.explode_features(documents_df, geojson.HEX_PROPERTIES)
    actual_df = features_df.select(
        "problem", "feature_no", "index", "resolution", geojson.geometry_type()
    )
    expected = [
        (None, 1, "a", 8, "Polygon"),
        (None, 2, None, None, None),
        (None, 3, "b", 8, None),
    ]
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("suffix", ["zip", "ods"])
def test_loads_backdated_and_repaired_files_once_and_reports_empty_files(
    spark, tmp_path, suffix
):
    if suffix == "zip":
        load = ingest.load_suburb_archives
        table_name = "suburb_boundaries"
        content = make_shapefile([("A", [])], "Web_Mercator")
    else:
        load = ingest.load_wind_workbooks
        table_name = "workbook_readings"
        content = make_workbook(
            row(cell("Date"), cell("A", 2), times=3) + row(cell("1/1/2025 1:00"))
        )
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    names = [f"{name}.{suffix}" for name in ("first", "re paired+%", "old", "empty")]
    for name, data in {
        names[0]: content,
        names[1]: content[:50],
        names[3]: b"",
    }.items():
        (input_dir / name).write_bytes(data)
    assert load(spark, str(input_dir), str(tmp_path)).count() == 1

    for name in names[1:3]:
        (input_dir / name).write_bytes(content)
    os.utime(input_dir / names[2], (0, 0))
    for _ in range(2):
        assert_rows(
            load(spark, str(input_dir), str(tmp_path)).select("file_name"),
            zip(names[:3]),
        )
    unreadable_df = store.read_published_table(
        spark, f"{tmp_path}/{table_name}_unreadable"
    )
    assert_rows(unreadable_df.select("file_name"), [(names[3],)])


def test_shapefile_ingest_assigns_holes_to_shells_and_is_idempotent(spark, tmp_path):
    land = box(0, 0, 10, 10)[::-1]
    lake = box(0, 1, 9, 9)
    island = box(2, 2, 8, 8)[::-1]
    pond = box(3, 3, 4, 4)
    exclave = box(20, 0, 22, 2)[::-1]
    archive = make_shapefile(
        [("ZOË", [pond, land, exclave, island, lake]), ("", [])], "Web_Mercator"
    )
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.zip").write_bytes(archive)
    (input_dir / "cut.zip").write_bytes(archive[:200])
    (input_dir / "notes.txt").write_text("not an archive")
    ingest.load_suburb_archives(spark, str(input_dir), str(tmp_path))
    (input_dir / "b.zip").write_bytes(
        make_shapefile([("B", [exclave])], 'GEOGCS["WGS 84"]')
    )

    assert_rows(
        ingest.load_suburb_archives(spark, str(input_dir), str(tmp_path)).drop(
            "district", "status"
        ),
        [
            ("a.zip", 1, 1, "ZOË", 3857, 3, 2, 25, 67.0, 0.0, 0.0, 22.0, 10.0),
            ("a.zip", 2, 2, None, 3857, 0, 0, 0, 0.0, None, None, None, None),
            ("b.zip", 1, 1, "B", None, 1, 0, 5, 4.0, 20.0, 0.0, 22.0, 2.0),
        ],
    )
    stored_df = spark.read.parquet(
        store.versions(spark, f"{tmp_path}/suburb_boundaries")[0]
    )
    expected_shape = [[land, lake], [exclave], [island, pond]]
    assert_rows(stored_df.select("record_no", "shape"), [(1, expected_shape), (2, [])])
    report_path = f"{tmp_path}/suburb_boundaries_unreadable"
    unreadable_df = store.read_batches(spark, report_path, "file_name string")
    assert_rows(unreadable_df, [("cut.zip",)])


def test_workbook_ingest_expands_repeats_and_uses_raw_cell_values(spark, tmp_path):
    sheet = (
        row(cell(times=1024), times=2)
        + row(
            cell("Date"),
            cell(times=2),
            cell("Far<text:s/><text:span>Hill</text:span>", 2),
        )
        + row(cell("1/1/2025 24:00"), cell("3", 4, value="2.75"), times=2)
        + row(cell("2/1/2025 1:00"), cell(times=2), cell(" 10 "), cell("3,4"))
        + row(cell(times=1024), times=1_000_000)
    )
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.ods").write_bytes(make_workbook(sheet, sheet))
    (input_dir / "cut.ods").write_bytes(make_workbook(sheet[:-9]))
    ingest.load_wind_workbooks(spark, str(input_dir), str(tmp_path))
    expected = [
        ("a.ods", n, "FAR HILL", parse_utc("2025-01-02"), 2.75, 2.75) for n in (4, 5)
    ]
    expected.append(("a.ods", 6, "FAR HILL", parse_utc("2025-01-02 01:00"), 10.0, None))
    assert_rows(
        ingest.load_wind_workbooks(spark, str(input_dir), str(tmp_path)), expected
    )
