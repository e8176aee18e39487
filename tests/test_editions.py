"""Tests for per-suburb releases and release refreshes. All secrets and files are synthetic."""

import hmac

import pytest

from civicgrid.operators.privacy import RELEASE_COLUMNS
from civicgrid.plans import editions, release
from civicgrid.sources import store
from tests.support import assert_rows, box, make_request, version, write_tables
from tests.test_sources import cell, row, make_workbook

HOME = "VELMORA SOUTH"
INSIDE = {"longitude": 20.5, "latitude": -26.5}
OUTSIDE = {"longitude": 22.5, "latitude": -26.5}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    header = ["Date", "Velmora South", "Velmora South"]
    readings = [
        ["1/1/2024 1:00", "10", "1"],
        ["1/1/2024 1:00", "20", "2"],
        ["1/1/2024 2:00", "60", "6"],
    ]
    new_workbook = make_workbook(
        row(*map(cell, header), times=3) + row(cell("1/1/2025 1:00"), cell("5", 2))
    )
    created = {"created": "2024-01-01 01:30"}
    return write_tables(
        tmp_path_factory.mktemp("editions"),
        service_requests=[
            *(
                make_request(number, **created, code=f"code {number}", **INSIDE)
                for number in "123"
            ),
            make_request("4", "2025-01-01 02:00", code="windless", **INSIDE),
            make_request("5", **created, **OUTSIDE),
        ],
        request_updates=[
            version(1, "1", 1, created="2024-01-01 01:45", code="code 1", **INSIDE),
            version(2, "2", 1, **created, code="recoded", **INSIDE),
            version(3, "3", 1, **created, **OUTSIDE),
            *[version(4, "6", 1, code="new", **INSIDE)] * 2,
        ],
        suburbs=[(1, HOME, None, None), (2, "WIDE", None, None)],
        travel_areas=[
            *((n, 1, 0, 1, [[box(20, -27, 21, -26)]]) for n in (1, 2)),
            (3, 2, 0, 1, [[box(20, -27, 23, -26)]]),
        ],
        wind_sheets=[("s", n, cells) for n, cells in enumerate([header, *readings], 3)],
        source_files=[("later.ods", new_workbook), ("cut.ods", new_workbook[:40])],
    )


def test_writes_one_release_per_suburb_with_keyed_pseudonyms(spark, folder, tmp_path):
    stations = {HOME: HOME, "WIDE": "NO SUCH STATION", "NO SUCH SUBURB": HOME}
    releases_df = editions.release_chosen_suburbs(
        spark, folder, str(tmp_path), stations, "made up"
    )
    assert_rows(releases_df.groupBy("suburb_name").count(), [(HOME, 4), ("WIDE", 5)])
    pseudonym = hmac.digest(b"made up", b"1", "sha256").hex()[:16]
    wind_df = releases_df.filter("notification_number = '1'").select(
        "suburb_name",
        "pseudonym",
        "hourly_speed_m_sec",
        "wind_speed_m_sec",
        "wind_dir_deg",
    )
    assert_rows(
        wind_df,
        [(HOME, pseudonym, 2.0, 3.0, 30.0), ("WIDE", pseudonym, None, None, None)],
    )

    assert editions.release_chosen_suburbs(spark, folder, str(tmp_path)).count() == 4
    (partition_dir,) = tmp_path.glob("suburb_releases/*/suburb_name=*")
    assert spark.read.parquet(str(partition_dir)).columns == list(RELEASE_COLUMNS)


def test_refresh_reports_visible_changes_and_is_idempotent(
    spark, folder, tmp_path, caplog
):
    release.release_catchment_requests(spark, folder, str(tmp_path))
    expected = [
        ("revised", "recoded", 3.0),
        ("withdrawn", "code 3", 3.0),
        ("revised", "windless", 5.0),
        ("added", "new", None),
    ]
    for _ in range(2):
        changes_df = editions.refresh_published_release(spark, folder, str(tmp_path))
        assert_rows(
            changes_df.select("change_kind", "code", "wind_speed_m_sec"), expected
        )
        assert list(store.versions(spark, f"{tmp_path}/release")) == [1]
    assert changes_df.columns[1:] == list(RELEASE_COLUMNS) and "cut.ods" in caplog.text
    current_df = spark.read.parquet(f"{tmp_path}/release").select("code")
    assert_rows(current_df, zip(["code 1", "recoded", "windless", "new"]))
