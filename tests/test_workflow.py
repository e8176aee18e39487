import logging

import pytest

from civicgrid import cli
from civicgrid.plans import workflow, workflow_sql
from civicgrid.sources import store
from tests.support import assert_matches_sql, assert_rows, data_dir, records


def test_interrupted_run_resumes_and_skips_completed_outputs(
    spark, tmp_path, monkeypatch, caplog
):
    input_dir = data_dir("sf0.001")
    original_write_parquet = store.write_parquet

    def interrupt_after_map_write(df, path, *options):
        result = original_write_parquet(df, path, *options)
        if "directorate_map" in path:
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "write_parquet", interrupt_after_map_write)
        workflow.run_all_with_restart(spark, input_dir, str(tmp_path))
    caplog.set_level(logging.INFO, "civicgrid")
    for _ in range(2):
        counts_df = workflow.run_all_with_restart(spark, input_dir, str(tmp_path))
        assert_matches_sql(counts_df, workflow_sql.RUN_ALL_WITH_RESTART, input_dir)

    attempt_counts = {
        table_dir.name: len(list(table_dir.iterdir()))
        for table_dir in tmp_path.iterdir()
    }
    assert set(attempt_counts.values()) == {1}
    assert [name for name in attempt_counts if name.endswith("_archive")] == [
        "directorate_map_archive"
    ]
    assert any(message.startswith("Output release took") for message in caplog.messages)


def test_cli_runs_only_the_selected_job(spark, tmp_path, capsys):
    cli.main(["run", data_dir("sf0.001"), str(tmp_path), "--only", "extract"])
    assert "hex_layer" in capsys.readouterr().out
    assert not (tmp_path / "release").exists()


def test_cli_run_applies_suburb_station_and_secret_options(spark, tmp_path):
    (tmp_path / "key").write_text("a secret made up for the test")
    input_dir = data_dir("sf0.001")
    release_args = ["--only", "release", "--secret-file", f"{tmp_path}/key"]
    cli.main(["run", input_dir, f"{tmp_path}/a", *release_args, "--station", "nowhere"])
    release_df = spark.read.parquet(f"{tmp_path}/a/release")
    assert_rows(
        release_df.selectExpr("length(hash_id)", "wind_dir_deg").distinct(),
        [(16, None)],
    )
    cli.main(["run", input_dir, f"{tmp_path}/b", *release_args, "--suburb", "NOWHERE"])
    assert store.read_published_table(spark, f"{tmp_path}/b/release").isEmpty()

    store.publish_table(
        spark.sql("SELECT '0123abcd' AS hash_id"), f"{tmp_path}/c/release"
    )
    with pytest.raises(FileExistsError):
        cli.main(["run", input_dir, f"{tmp_path}/c", *release_args])


def test_cli_job_applies_parameter_overrides(spark, tmp_path):
    arguments = [data_dir("sf0.001"), str(tmp_path), "--set", "min_count=1000000"]
    cli.main(["job", "lump_rare_categories", *arguments])
    published_df = store.read_published_table(spark, f"{tmp_path}/lump_rare_categories")
    assert published_df.filter("code = 'Other'").count() == len(
        records("service_requests", "sf0.001")
    )


def test_cli_does_not_fall_back_to_demo_secret(spark, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["job", "pseudonymise_keyed", data_dir("sf0.001"), str(tmp_path)])
