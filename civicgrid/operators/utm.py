"""Convert between WGS 84 longitude/latitude and Universal Transverse Mercator coordinates.

Uses the Krueger series to fourth order, accurate to about a micrometre within a few zones of the
central meridian (C. F. F. Karney, "Transverse Mercator with an accuracy of a few nanometers",
Journal of Geodesy 85, 2011).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.functions.numbers import sql_double
from civicgrid.operators.relational import with_columns_evaluated_once, with_sql_columns

SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257223563
CENTRAL_SCALE = 0.9996
FALSE_EASTING_M = 500_000
SOUTHERN_FALSE_NORTHING_M = 10_000_000

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = sql_double((FLATTENING * (2 - FLATTENING)) ** 0.5)
_RADIUS = sql_double(
    CENTRAL_SCALE * SEMI_MAJOR_AXIS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)

# Series coefficients: sphere to plane, plane to sphere, and conformal to geodetic latitude.
_FORWARD_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_INVERSE_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_LATITUDE_COEFFS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def to_utm(points: DataFrame, srid: int, where: Column | None = None) -> DataFrame:
    """Project ``longitude`` and ``latitude`` to zone ``srid``, adding ``easting`` and ``northing``.

    Rows that do not satisfy ``where`` get nulls; use it to exclude points far from the zone.
    """
    meridian, false_northing = _get_zone_params(srid)
    should_project = F.lit(True) if where is None else where
    staged = points.withColumns(
        {
            "_lon": F.when(should_project, F.radians(F.col("longitude") - meridian)),
            "_sin_lat": F.when(should_project, F.sin(F.radians("latitude"))),
        }
    )
    staged = with_sql_columns(
        staged,
        _tan=f"sinh(atanh(_sin_lat) - {_ECCENTRICITY} * atanh({_ECCENTRICITY} * _sin_lat))",
    )
    staged = with_sql_columns(
        staged,
        _xi="atan2(_tan, cos(_lon))",
        _eta="atanh(sin(_lon) / sqrt(1 + _tan * _tan))",
    )
    xi_correction, eta_correction = _corrections_sql(_FORWARD_COEFFS)
    return with_columns_evaluated_once(
        staged,
        easting=F.expr(f"{FALSE_EASTING_M} + {_RADIUS} * (_eta + {eta_correction})"),
        northing=F.expr(f"{false_northing} + {_RADIUS} * (_xi + {xi_correction})"),
    ).drop("_lon", "_sin_lat", "_tan", "_xi", "_eta")


def from_utm(
    points: DataFrame,
    srid: int,
    metres: tuple[str, str] = ("easting", "northing"),
    degrees: tuple[str, str] = ("longitude", "latitude"),
) -> DataFrame:
    """Convert the UTM ``metres`` columns to longitude and latitude in the ``degrees`` columns."""
    meridian, false_northing = _get_zone_params(srid)
    (easting, northing), (lon, lat) = metres, degrees
    staged = with_sql_columns(
        points,
        _xi=f"({northing} - {false_northing}) / {_RADIUS}",
        _eta=f"({easting} - {FALSE_EASTING_M}) / {_RADIUS}",
    )
    xi_correction, eta_correction = _corrections_sql(_INVERSE_COEFFS)
    staged = with_sql_columns(
        staged, _xi=f"_xi - ({xi_correction})", _eta=f"_eta - ({eta_correction})"
    )
    staged = with_sql_columns(staged, _chi="asin(sin(_xi) / cosh(_eta))")
    output_cols = {
        lon: F.expr(f"{meridian} + degrees(atan2(sinh(_eta), cos(_xi)))"),
        lat: F.expr(
            f"degrees(_chi + {_series_sql(_LATITUDE_COEFFS, 'sin({k} * _chi)')})"
        ),
    }
    return with_columns_evaluated_once(staged.drop(lon, lat), **output_cols).drop(
        "_xi", "_eta", "_chi"
    )


def _get_zone_params(srid: int) -> tuple[int, int]:
    """Return the central meridian and false northing of EPSG:326xx (north) or 327xx (south)."""
    hemisphere, zone = divmod(srid, 100)
    if hemisphere not in (326, 327) or not 1 <= zone <= 60:
        raise ValueError(f"EPSG:{srid} is not a WGS 84 UTM zone.")
    return 6 * zone - 183, SOUTHERN_FALSE_NORTHING_M if hemisphere == 327 else 0


def _corrections_sql(coefficients: Sequence[float]) -> tuple[str, str]:
    return (
        _series_sql(coefficients, "sin({k} * _xi) * cosh({k} * _eta)"),
        _series_sql(coefficients, "cos({k} * _xi) * sinh({k} * _eta)"),
    )


def _series_sql(coefficients: Sequence[float], template: str) -> str:
    terms = (
        f"{sql_double(c)} * {template.format(k=2 * j)}"
        for j, c in enumerate(coefficients, 1)
    )
    return " + ".join(terms)
