"""Geographic coordinates: bounding boxes, great-circle distances and Web Mercator projection."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicgrid.functions.numbers import is_finite, sql_double

MEAN_EARTH_RADIUS_M = 6371008.8
WEB_MERCATOR_RADIUS_M = 6378137.0


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(
        self, lon: Column | str = "longitude", lat: Column | str = "latitude"
    ) -> Column:
        """Test whether the point is in the box; never true if a coordinate is missing."""
        lon, lat = (
            F.col(value) if isinstance(value, str) else value for value in (lon, lat)
        )
        return lon.between(self.west, self.east) & lat.between(self.south, self.north)


WORLD_BOUNDS = BoundingBox(west=-180.0, east=180.0, south=-90.0, north=90.0)


def has_coordinates(lon: str = "longitude", lat: str = "latitude") -> Column:
    """Test whether both coordinates are finite, without validating their range."""
    return is_finite(lon) & is_finite(lat)


def haversine_distance_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Compute the haversine distance in metres between two points; exactly 0 if they are equal."""
    return F.expr(f"""
        {sql_double(2 * MEAN_EARTH_RADIUS_M)} * asin(sqrt(
            pow(sin(radians({lat_a} - {lat_b}) / 2), 2)
            + cos(radians({lat_a})) * cos(radians({lat_b}))
              * pow(sin(radians({lon_a} - {lon_b}) / 2), 2)))""")


def to_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Project degrees to EPSG:3857 metres; null past the antimeridian and at or past the poles."""
    x = F.radians(lon) * WEB_MERCATOR_RADIUS_M
    y = F.asinh(F.tan(F.radians(lat))) * WEB_MERCATOR_RADIUS_M
    return F.when(F.abs(lon) <= 180, x), F.when(F.abs(lat) < 90, y)


def from_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert EPSG:3857 metres to longitude and latitude."""
    lon = F.degrees(x / WEB_MERCATOR_RADIUS_M)
    return lon, F.degrees(F.atan(F.sinh(y / WEB_MERCATOR_RADIUS_M)))


def z_order(lon: str = "longitude", lat: str = "latitude") -> Column:
    """Return a Z-order sort key that tends to cluster nearby points, on a grid of about 100 m."""

    def spread_bits(degrees: str) -> str:
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return (
            f"bigint(conv(bin(pmod(floor(({degrees} + 180) * 1024), 1048576)), 4, 10))"
        )

    return F.expr(f"2 * {spread_bits(lat)} + {spread_bits(lon)}")
