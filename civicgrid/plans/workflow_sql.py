"""DuckDB reference query for the output row counts of a full pipeline run."""

from civicgrid.plans.catchment_sql import CATCHMENT_SUBSAMPLE
from civicgrid.plans.hex_layer_sql import HEX_FEATURES
from civicgrid.plans.indexing_sql import UNMATCHED_REQUESTS
from civicgrid.plans.reports_sql import CHART_LABEL
from civicgrid.plans.validation_sql import RECONCILE_REQUEST_ROWS

RUN_ALL_WITH_RESTART = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "hex_layer": f"FROM {HEX_FEATURES} WHERE resolution = 8",
        "indexed_requests": "FROM service_requests",
        "failed_joins": UNMATCHED_REQUESTS,
        "unreconciled_requests": RECONCILE_REQUEST_ROWS,
        "directorate_map": "FROM hex_polygons",
        "release": CATCHMENT_SUBSAMPLE,
        "release_boxplot": f"SELECT DISTINCT {CHART_LABEL} FROM ({CATCHMENT_SUBSAMPLE})",
    }.items()
)
