"""Municipality-specific constants and policies that the jobs use as defaults."""

from civicgrid.functions.sphere import BoundingBox

SERVICE_REGION = BoundingBox(west=16.0, east=23.0, south=-29.0, north=-24.0)

# UTM zone 34 south, the projected CRS for all calculations in metres.
METRIC_SRID = 32734

# Requests are indexed by H3 cells at this resolution; "0" is the sentinel for a missing location.
HEX_RESOLUTION = 8
NO_LOCATION_CELL = "0"

# A higher rate of unmatched requests indicates a systematic error, not isolated bad addresses.
MAX_JOIN_FAILURE_RATE = 0.001

# The suburb whose catchment is published, and the header substring identifying its wind station.
CATCHMENT_SUBURB = "VELMORA SOUTH"
CATCHMENT_STATION = "velmora"

# The time zone of timestamps in the wind spreadsheets, which do not specify one.
WIND_CLOCK_ZONE = "UTC"

# Maximum distances for matching a location to a road junction or a wind station.
ROAD_SNAP_METRES = 500.0
STATION_RANGE_METRES = 10_000.0

# The spatial and temporal resolution of published data.
RELEASE_GRID_METRES = 500
RELEASE_PERIOD_HOURS = 6
