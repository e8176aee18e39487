"""Run extraction, indexing and release as a single unattended, resumable pipeline."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.pseudonyms import HMAC_PSEUDONYM_LENGTH
from civicgrid.municipality import CATCHMENT_STATION, CATCHMENT_SUBURB
from civicgrid.plans import hex_layer, indexing, release, reports
from civicgrid.session import resolve_output_folder, timed
from civicgrid.sources import store
from civicgrid.sources.tables import read_control_copy, read_table

log = logging.getLogger(__name__)

JOB_OUTPUTS = {
    "extract": ("hex_layer",),
    "index": (
        "indexed_requests",
        "failed_joins",
        "unreconciled_requests",
        "directorate_map",
    ),
    "release": ("release", "release_boxplot"),
}


def run_all_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[str] = tuple(JOB_OUTPUTS),
    strict: bool = False,
    suburb: str = CATCHMENT_SUBURB,
    station: str = CATCHMENT_STATION,
    secret: str | None = None,
) -> DataFrame:
    """Build any outputs of ``jobs`` missing from ``output_dir`` and return row counts per output.

    The release covers ``suburb``, with wind readings from ``station`` and pseudonyms keyed by
    ``secret``. Completed outputs are never rebuilt, so use a new ``output_dir`` when the input or
    settings change.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    output_names = [name for job in jobs for name in JOB_OUTPUTS[job]]

    def read_input(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def read_output(name: str) -> DataFrame:
        version_path = store.get_current_version_path(spark, f"{output_dir}/{name}")
        return spark.read.load(
            version_path, "text" if name == "hex_layer" else "parquet"
        )

    def extract_hex_layer() -> None:
        hex_layer.extract_layer(
            read_input("hex_documents"), read_input("hex_polygons"), output_dir
        )

    def index_requests() -> None:
        indexing.publish_indexed(
            indexing.indexed_requests(spark, data_dir), output_dir, strict
        )

    def reconcile_requests() -> None:
        control_copy = read_control_copy(spark, data_dir)
        indexing.publish_unreconciled(
            read_output("indexed_requests"), control_copy, output_dir
        )

    def publish_directorate_map() -> None:
        cells = reports.directorate_map(
            read_output("indexed_requests"), read_input("hex_polygons")
        )
        store.publish_table(cells, f"{output_dir}/directorate_map")

    def publish_release() -> None:
        release.release_catchment_requests(
            spark, data_dir, output_dir, suburb, station, secret
        )

    def publish_boxplot() -> None:
        store.publish_table(
            reports.duration_boxplot(read_output("release")),
            f"{output_dir}/release_boxplot",
        )

    output_builders: dict[str, Callable[[], None]] = {
        "hex_layer": extract_hex_layer,
        "indexed_requests": index_requests,
        "failed_joins": index_requests,
        "unreconciled_requests": reconcile_requests,
        "directorate_map": publish_directorate_map,
        "release": publish_release,
        "release_boxplot": publish_boxplot,
    }
    if (
        secret
        and "release" in output_names
        and store.versions(spark, f"{output_dir}/release")
    ):
        if (
            not read_output("release")
            .filter(F.length("hash_id") < HMAC_PSEUDONYM_LENGTH)
            .isEmpty()
        ):
            raise FileExistsError(
                f"{output_dir} already holds a release made without a secret."
            )

    for name in output_names:
        if store.versions(spark, f"{output_dir}/{name}"):
            log.info("Output %s is already complete", name)
        else:
            with timed(f"Output {name}"):
                output_builders[name]()

    counts = (
        read_output(name).agg(
            F.lit(name).alias("output_name"), F.count("*").alias("row_count")
        )
        for name in output_names
    )
    return reduce(DataFrame.union, counts)
