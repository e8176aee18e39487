"""End-to-end test from ingesting published files to the release, without a routing service."""

import csv
import gzip
import json
import shutil

from civicgrid.plans import indexing_sql, inputs, workflow, workflow_sql
from civicgrid.sources import store
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    records,
    rows,
    run_sql,
)

SCALE = "sf0.001"


def write_csv(path, lines):
    with gzip.open(path, "wt", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(
            ["NA" if value is None else value for value in line] for line in lines
        )


def make_hexagon_feature(cell: dict) -> dict:
    coordinates = [[[v["x"], v["y"]] for v in ring] for ring in cell["shape"][0]]
    geometry = {"type": "Polygon", "coordinates": coordinates}
    return {"properties": {"index": cell["hex_index"]}, "geometry": geometry}


def test_pipeline_runs_end_to_end_from_source_files(spark, tmp_path):
    input_dirs = {name: tmp_path / name for name in inputs.READERS}
    for input_dir in input_dirs.values():
        input_dir.mkdir()
    tables_dir = input_dirs["travel_areas"]
    for name in ("road_nodes", "road_edges"):
        shutil.copy(f"{data_dir(SCALE)}/{name}.parquet", tables_dir)
    for source_file in records("source_files", SCALE):
        input_dir = input_dirs[
            "suburbs" if source_file["file_name"].endswith(".zip") else "wind_sheets"
        ]
        (input_dir / source_file["file_name"]).write_bytes(source_file["file_bytes"])
    for document in records("hex_documents", SCALE):
        (input_dirs["hex_documents"] / document["file_name"]).write_text(
            document["geojson"]
        )
    features = [make_hexagon_feature(cell) for cell in records("hex_polygons", SCALE)]
    (input_dirs["hex_polygons"] / "cells.geojson").write_text(
        json.dumps({"features": features})
    )

    # Inject two synthetic errors: a row with too few fields and an incorrect hex index.
    indexed = run_sql(indexing_sql.INDEX_SERVICE_REQUESTS, data_dir(SCALE))
    header, requests = indexed.column_names, rows(indexed)
    requests = [
        [v.strip() or None if isinstance(v, str) else v for v in r] for r in requests
    ]
    csv_rows = [
        [n, *line[:15]] for n, line in enumerate([header, *requests, ["short"]])
    ]
    write_csv(input_dirs["service_requests"] / "requests.csv.gz", csv_rows)
    expected_hex_index, requests[0][15] = requests[0][15], "wrong"
    write_csv(
        input_dirs["request_copy"] / "copy.csv.gz",
        [line[:16] for line in [header, *requests]],
    )

    for name, input_dir in input_dirs.items():
        inputs.import_table(spark, name, str(input_dir), str(tables_dir))
    counts_df = workflow.run_all_with_restart(spark, str(tables_dir), f"{tmp_path}/out")

    output_filter = "output_name != 'unreconciled_requests'"
    expected_sql = f"FROM ({workflow_sql.RUN_ALL_WITH_RESTART}) WHERE {output_filter}"
    assert_matches_sql(counts_df.filter(output_filter), expected_sql, str(tables_dir))
    assert (
        dict(rows(counts_df))["indexed_requests"] == len(requests)
        and dict(rows(counts_df))["release"]
    )
    unreconciled_df = store.read_published_table(
        spark, f"{tmp_path}/out/unreconciled_requests"
    )
    assert_rows(unreconciled_df, [(*requests[0][:15], expected_hex_index, "polygon")])
    rejects_df = store.read_published_table(
        spark, f"{tables_dir}/service_requests_rejects"
    )
    assert_rows(rejects_df, [("requests.csv", f"field_count in line {len(csv_rows)}")])
