"""The smallest sample tables, extended with synthetic edge-case and malformed rows."""

import datetime
import math
from pathlib import Path

from civicgrid.sources.tables import REQUEST_COLUMNS, SCHEMAS
from tests.support import make_csv_line, records, ring, write_tables

EDGE_CASE_VALUES = [
    {"latitude": math.nan},
    {"latitude": math.nan, "longitude": -math.inf},
    {"latitude": 91.0},
    {"latitude": -90.0},
    {"longitude": 1e15},
    {"latitude": -29.0, "longitude": 16.0},
    {"latitude": -24.0, "longitude": 23.0},
    {"reference_number": math.nan},
    {"creation_timestamp": datetime.datetime(2023, 12, 31, 23, 59, 59)},
    {"directorate": "COMMUNITY SERVICES AND HEALTH", "code": 'two\nlines, "quoted"\\'},
    {"directorate": "", "official_suburb": "  ", "cause_code": "NA"},
    {"official_suburb": " velmora south "},
    *({name: None} for name in REQUEST_COLUMNS[1:]),
    dict.fromkeys(REQUEST_COLUMNS[1:]),
]


def write_edge_case_tables(output_dir: Path) -> str:
    tables = {name: records(name, "sf0.001") for name in SCHEMAS}

    requests = tables["service_requests"]
    base_request = next(
        r
        for r in requests
        if r["official_suburb"] == "VELMORA SOUTH" and all(r.values())
    )
    hot_key_copies = [{}] * (len(requests) // 2)
    extra_requests = [
        base_request | {"notification_number": f"9{n:011}"} | overrides
        for n, overrides in enumerate(EDGE_CASE_VALUES + hot_key_copies)
    ]
    extra_requests += [
        base_request | {"notification_number": number} for number in ("7", "007", "A-1")
    ]
    requests += extra_requests
    tables["request_copy"] += extra_requests[:20] + [base_request] * 300
    tables["request_updates"] += [
        request | {"update_id": -n, "changed_at": datetime.datetime(2025, 3, 1)}
        for n, request in enumerate(
            extra_requests[:8]
            + [base_request | overrides for overrides in EDGE_CASE_VALUES],
            1,
        )
    ]

    tables["request_lines"] += [
        ("header_only.csv", 1, "x"),
        ("odd.csv", 1, make_csv_line()),
    ]
    tables["request_lines"] += [
        ("odd.csv", 2, " "),
        ("odd.csv", 3, make_csv_line(latitude="inf")),
    ]
    tables["hex_documents"] += [("empty.geojson", ""), ("_no features.geojson", "{}")]
    tables["hex_polygons"][0]["centroid_lat"] = None

    base_suburb = next(
        s for s in tables["suburbs"] if s["suburb_name"] == "VELMORA SOUTH"
    )
    tables["suburbs"] += [
        base_suburb | {"suburb_id": 1, "shape": None},
        base_suburb | {"suburb_id": 2, "shape": [[ring((None, 1), (math.nan, 2))]]},
        base_suburb | {"suburb_id": 3, "suburb_name": None},
    ]
    base_area = next(
        a for a in tables["travel_areas"] if a["suburb_id"] == base_suburb["suburb_id"]
    )
    tables["travel_areas"] += [base_area | {"area_id": n} for n in range(10)]
    tables["travel_areas"] += [base_area | {"area_id": 10, "shape": None}]

    hub_node = tables["road_nodes"][0]
    tables["road_nodes"] += [hub_node | {"node_id": n} for n in range(70)]
    tables["road_edges"] += [
        (n, hub_node["node_id"], n, None, n - 3) for n in range(200)
    ]
    tables["wind_sheets"] += [
        ("zz", 3, ["Date", " velmora SOUTH", "Velmora", None, "", "Nowhere"]),
        (
            "zz",
            4,
            [
                base_request["creation_timestamp"].strftime("%d/%m/%Y %H:01"),
                "1",
                "2",
                "",
                "",
                "3",
            ],
        ),
        (
            "zz",
            5,
            [base_request["creation_timestamp"].strftime("%d/%m/%Y %H:00"), "-0", "11"],
        ),
        ("zz", 6, [None]),
        ("zz", 7, []),
    ]
    return write_tables(output_dir, **tables)
