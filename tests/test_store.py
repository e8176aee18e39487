import os
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicgrid.plans.ingest import RequestStore
from civicgrid.session import get_shared_folder
from civicgrid.sources import store
from civicgrid.sources.keyed_table import KeyedTable
from tests.support import assert_rows, make_dataframe, version


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    store.publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(InterruptedError), store.new_version(
        spark, str(tmp_path)
    ) as version_dir:
        store.write_parquet(spark.range(5), version_dir)
        raise InterruptedError
    assert store.read_published_table(spark, str(tmp_path)).count() == 2
    store.publish_table(spark.range(0), str(tmp_path))
    assert store.read_published_table(spark, str(tmp_path)).count() == 0


def test_append_batch_is_idempotent(spark, tmp_path):
    assert store.read_batches(spark, str(tmp_path), "id bigint").count() == 0
    for batch_id in (0, 1, 1):
        store.append_batch(spark.range(2), str(tmp_path), batch_id)
    assert store.read_batches(spark, str(tmp_path), "id bigint").count() == 4


def test_materialise_writes_to_shared_folder(spark):
    files = store.materialise(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in uri for uri in files
    )


def test_temporary_stages_cleans_up_only_files_created_in_scope(spark):
    outer_df = store.materialise(spark.range(3))
    with store.temporary_stages(spark):
        temp_files = store.materialise(outer_df).inputFiles()
    assert outer_df.count() == 3
    assert not any(os.path.exists(urlparse(uri).path) for uri in temp_files)


def test_table_directory_exposes_only_current_version_to_parquet_readers(
    spark, tmp_path
):
    path = f"{tmp_path}/release"
    for row_count in (5, 3):
        store.publish_table(spark.range(row_count), path)
    with pytest.raises(InterruptedError), store.new_version(spark, path) as version_dir:
        store.write_parquet(spark.range(7), version_dir)
        raise InterruptedError
    assert len(os.listdir(path)) == 1 and len(os.listdir(f"{path}_archive")) == 2
    assert spark.read.parquet(path).count() == len(pq.read_table(path)) == 3


def test_upserts_replace_rows_across_compactions(spark, tmp_path):
    schema = "k string, v int"
    table = KeyedTable(
        spark, f"{tmp_path}/t", ["k"], schema, F.col("k") == "c", max_runs=2
    )
    snapshots = [{}]
    for version_no, keys in enumerate(
        [["a", None], ["b"], [None, "b"], ["c"], [], ["a"]]
    ):
        table.upsert(
            make_dataframe(spark, [(key, version_no) for key in keys], schema),
            table.next_version(),
        )
        snapshots.append(snapshots[-1] | dict.fromkeys(keys, version_no))
    for version_no in (0, 3, 4):
        assert_rows(table.read(before=version_no), snapshots[version_no].items())
    assert_rows(table.read(), snapshots[-1].items())


def test_precedence_overrides_version_order_across_compactions(spark, tmp_path):
    schema = "k string, rank int, v int"
    table = KeyedTable(
        spark, f"{tmp_path}/t", ["k"], schema, F.lit(0), max_runs=2, precedence=["rank"]
    )
    first_batch = [("a", 9, None), ("a", 1, 1), (None, 1, 1)]
    second_batch = [("a", 5, 2), (None, 2, 2)]
    for version_no, rows in enumerate(
        [first_batch, second_batch, [("a", 7, 3), (None, 2, 3)]]
    ):
        table.upsert(make_dataframe(spark, rows, schema), version_no)
    assert_rows(table.read(before=1), [("a", 9, None), (None, 1, 1)])
    assert_rows(table.read(before=2), [("a", 9, None), (None, 2, 2)])
    assert_rows(table.candidates(before=2), first_batch + second_batch)
    for compacted_df in (table.read(), table.candidates()):
        assert_rows(compacted_df, [("a", 9, None), (None, 2, 3)])


def test_lookup_prunes_partitions_and_small_upserts_avoid_full_rewrite(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, f"{tmp_path}/t", ["id"], "id bigint", F.expr("id div 1000"), max_runs=2
    )
    table.upsert(spark.range(8000), 0)
    monkeypatch.delattr(store, "versions")
    for key in range(1, 5):
        table.upsert(spark.range(key, key + 1), table.next_version())
    pruned_df = table.read(near=spark.range(1))
    assert pruned_df.count() == 1000 and len(pruned_df.inputFiles()) == 2
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(file_row_counts) < 8020 and table.read().count() == 8000


def test_request_store_handles_out_of_order_and_duplicate_updates(spark, tmp_path):
    export = [
        {"notification_number": key, "code": "old"}
        for key in ("back", "cleared", "quiet")
    ]
    export = make_dataframe(spark, export, "service_requests")
    first_batch = [
        version(1, "back", 1, code="new"),
        version(9, "cleared", 1, code="new"),
    ]
    second_batch = [
        version(3, "back", 1, code="old"),
        version(4, "cleared", 2),
        version(5, "fresh", 2),
    ] * 2
    for batch in (first_batch, second_batch, first_batch):
        request_store = RequestStore(export, str(tmp_path))
        request_store.apply(make_dataframe(spark, batch, "request_updates"))
    expected = [
        ("back", "old", "unchanged"),
        ("cleared", None, "updated"),
        ("quiet", "old", "unchanged"),
        ("fresh", None, "inserted"),
    ]
    assert_rows(
        request_store.current().select("notification_number", "code", "outcome"),
        expected,
    )
