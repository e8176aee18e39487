"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

import math

import pytest
from pyspark.sql import functions as F

from civicgrid.operators import overlay, proximity
from civicgrid.operators.containment import index_polygons
from civicgrid.operators.relational import (
    get_broadcast_threshold,
    get_latest_rows,
    null_safe_join,
    prefilter_by_keys,
)
from civicgrid.plans import catchment, indexing, release, wind
from civicgrid.sources.keyed_table import KeyedTable
from civicgrid.streaming.runner import aggregate_incrementally
from tests.support import box, data_dir, get_executed_plan, layer, ring


@pytest.fixture
def large_cluster(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and coordinates."""
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    coord_exprs = ("key % 30 + 0.5D AS longitude", "key % 29 + 0.5D AS latitude")
    return df.selectExpr("*", "sha(string(id)) AS payload", *coord_exprs)


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df)


def test_skew_join_applies_when_joining_to_own_aggregate(large_cluster, skewed):
    assert "skew=true" in get_final_plan(
        null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("side", [1, 1.25], ids=["cells", "overlapping polygons"])
def test_spatial_join_handles_skew_without_broadcasting_large_layer(
    spark, large_cluster, skewed, side
):
    squares = [[[box(x, y, x + side, y + side)]] for x in range(30) for y in range(30)]
    plan = get_final_plan(
        index_polygons(layer(spark, squares, "cell"), "cell").locate(skewed)
    )
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "limit, most_others", [("1m", 10), ("4k", 1000), ("-1", 19_800)]
)
def test_prefilter_has_no_false_negatives_at_any_size(
    spark, configure, limit, most_others
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id % 7, 0) AS a", "string(id div 7) AS b"
    )
    actual_ids = {
        row.id
        for row in prefilter_by_keys(
            df, df.filter("id % 100 = 0"), ["a", "b"]
        ).collect()
    }
    expected_ids = set(range(0, 20_000, 100))
    assert expected_ids <= actual_ids and len(actual_ids - expected_ids) <= most_others


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_unit_squares(spark, grid_size: int = 30):
    squares = [
        [[box(x, y, x + 1, y + 1)]] for x in range(grid_size) for y in range(grid_size)
    ]
    return layer(spark, squares, "cell")


def test_null_coordinates_do_not_cause_partition_skew(
    spark, large_cluster, configure, skewed
):
    configure({"spark.sql.adaptive.enabled": "false"})
    points_df = skewed.withColumn("latitude", F.expr("IF(key = 0, NULL, latitude)"))
    assert (
        largest_task_share(
            index_polygons(make_unit_squares(spark), "cell").locate(points_df)
        )
        < 0.1
    )


def test_skewed_tile_is_split_in_streaming_aggregation(
    spark, large_cluster, skewed, tmp_path
):
    skewed.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(skewed.schema).parquet(f"{tmp_path}/in")
    cell_index = index_polygons(make_unit_squares(spark), "cell")
    plans = []

    def aggregate_batch(batch_df):
        plans.append(get_final_plan(cell_index.locate(batch_df)))
        return cell_index.locate(batch_df).select("cell").distinct()

    table = KeyedTable(spark, f"{tmp_path}/seen", ["cell"], "cell bigint", F.lit(0))
    aggregate_incrementally(
        stream_df, aggregate_batch, lambda df: df.distinct(), table, every=None
    )
    assert "skew=true" in plans[0]


def test_complex_polygon_overlay_is_distributed_across_tasks(
    spark, large_cluster, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    angles = (math.tau * n / 4000 for n in range(4000))
    circle_df = layer(
        spark,
        [[[ring(*((15 + 14 * math.cos(t), 15 + 14 * math.sin(t)) for t in angles))]]],
    )
    edge_dfs = overlay._extract_signed_edges(
        make_unit_squares(spark), "cell"
    ), overlay._extract_signed_edges(circle_df, "id")
    assert largest_task_share(overlay._join_edges_on_y_overlap(*edge_dfs)) < 0.15


def test_nearest_neighbour_search_prunes_dense_cluster(
    spark, large_cluster, monkeypatch
):
    coord_exprs = (
        "20 + id % 200 * 2e-5 AS target_lon",
        "id div 200 * 2e-5 AS target_lat",
    )
    targets_df = spark.range(40_000).selectExpr("id", *coord_exprs)
    sites_df = spark.range(200).selectExpr(
        "id AS site", "19.998D AS longitude", "id * 2e-5 AS latitude"
    )
    row_counts = []
    materialise = proximity.materialise

    def materialise_spy(df):
        materialised_df = materialise(df)
        row_counts.append(materialised_df.count() if "site" in df.columns else 0)
        return materialised_df

    monkeypatch.setattr(proximity, "materialise", materialise_spy)
    nearest_df = proximity.find_nearest_targets(sites_df, targets_df, "id", 500)
    assert nearest_df.filter("id = 200 * site").count() == 200
    assert 0 < max(row_counts) < 200 * 300


def test_get_latest_rows_applies_partial_limit_before_shuffle(skewed):
    assert "1, Partial" in get_final_plan(get_latest_rows(skewed, ["key"], ["id"]))


def test_small_hexagon_layer_is_broadcast_without_shuffle(spark):
    plan = get_final_plan(indexing.hex_point_pairs(spark, data_dir()))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "struct<notification_number:string,latitude:double,longitude:double>" in plan


def test_sheet_headers_are_broadcast_without_shuffling_sheets(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    plan = get_final_plan(wind.clean_station_wind(spark, data_dir()))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_catchment_uses_single_scan_with_bounding_box_pushdown(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(catchment.catchment_subsample(spark, data_dir()))
    above_scan, _, below_scan = plan.split("== Initial Plan ==")[0].partition(
        "service_requests.parquet"
    )
    assert "GreaterThanOrEqual(longitude" in below_scan.splitlines()[0]
    assert "Exchange" not in above_scan and "service_requests.parquet" not in below_scan


@pytest.mark.parametrize(
    "job",
    [
        indexing.indexed_requests,
        indexing.request_h3_cells,
        release.generalise_locations,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, configure, job):
    configure({"spark.sql.adaptive.enabled": "false"})
    stages = job(spark, data_dir())._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        < 8000
    )


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("2048b", 2048), ("64MB", 64 << 20)]
)
def test_broadcast_threshold_matches_session_config(spark, configure, setting, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert get_broadcast_threshold(spark) == limit
