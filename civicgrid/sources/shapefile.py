"""Read zipped polygon Shapefiles. Python only decodes the bytes; Spark SQL builds the polygons."""

import io
import re
import struct
import zipfile
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.operators.relational import with_columns_evaluated_once, with_sql_columns
from civicgrid.session import register_module_by_value
from civicgrid.sources.files import decode_files

register_module_by_value(__name__)

# Names and codes that identify EPSG:3857 in .prj files.
_WEB_MERCATOR = re.compile(
    r"web.mercator|pseudo.mercator|mercator.auxiliary.sphere|\"EPSG\",\s*\"?3857\b",
    re.IGNORECASE,
)


def read_records(archives: DataFrame) -> DataFrame:
    """Return one row per record, or a single row with ``problem`` set for a corrupt archive.

    Columns include ``record_no``, ``attributes`` (field name to string, blanks as null), ``srid``
    (3857 or null), ``shape``, ``shell_count``, ``hole_count`` and the planar ``area``.
    """
    fields_ddl = "record_no int, attributes map<string,string>, srid int, parts array<array<double>>"
    points_sql = """transform(parts, xy -> transform(slice(xy, 1, size(xy) div 2), (_, i) ->
        struct(xy[2 * i] AS x, xy[2 * i + 1] AS y)))"""
    clockwise_area_sql = f"-{shapes.signed_area_sql('ring')}"
    rings_sql = f"transform(points[0], (ring, n) -> struct({clockwise_area_sql} AS area, n, ring))"

    records_df = decode_files(archives, _decode_archive, fields_ddl)
    records_df = with_columns_evaluated_once(
        records_df, points=shapes.clean_shape(f"array({points_sql})")
    )
    records_df = with_columns_evaluated_once(records_df, rings=F.expr(rings_sql))
    return with_sql_columns(
        _with_shape(records_df),
        shell_count="size(filter(rings, r -> r.area > 0))",
        hole_count="size(filter(rings, r -> r.area < 0))",
        area="aggregate(rings, 0D, (total, r) -> total + r.area)",
    ).drop("parts", "points", "rings")


def _with_shape(df: DataFrame) -> DataFrame:
    """Group ``rings`` into polygons. Only winding order distinguishes shells (clockwise) from holes.

    Each hole is assigned to the smallest shell that is larger than it and contains one of its
    vertices. A hole with no enclosing shell is kept as a separate polygon.
    """
    shells_sql = f"""transform(filter(rings, s -> s.area > 0), s ->
        struct(s.area, s.n, {shapes.ring_edges_sql("s.ring")} AS edges))"""
    parent_shells_sql = f"""transform(rings, hole -> array_min(filter(shells, s ->
        hole.area < 0 AND s.area > -hole.area
        AND exists(hole.ring, v -> {shapes.contains_point_sql("s.edges", "v.x", "v.y")}))).n)"""
    shape_sql = """transform(filter(rings, s -> owners[s.n] IS NULL), s ->
        array_prepend(filter(rings, hole -> owners[hole.n] = s.n).ring, s.ring))"""
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, shells=F.expr(shells_sql)),
        owners=F.expr(parent_shells_sql),
    )
    return with_sql_columns(df, shape=shape_sql).drop("shells", "owners")


def _decode_archive(content: bytes) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        visible_names = (
            name
            for name in archive.namelist()
            if not name.split("/")[-1].startswith(".")
        )
        members = {name.lower().rsplit(".")[-1]: name for name in visible_names}
        shp = archive.read(members["shp"])
        dbf = archive.read(members["dbf"])
        projection = (
            archive.read(members["prj"]).decode("latin-1") if "prj" in members else ""
        )
    srid = 3857 if _WEB_MERCATOR.search(projection) else None
    records = zip(_parts(shp), _parse_dbf_attributes(dbf), strict=True)
    for record_no, (parts, attributes) in enumerate(records, 1):
        yield {
            "record_no": record_no,
            "attributes": attributes,
            "srid": srid,
            "parts": parts,
        }


def _parts(shp: bytes) -> Iterator[list[np.ndarray]]:
    """Yield each record's rings as flat arrays of interleaved x and y coordinates."""
    offset = 100
    while offset < len(shp):
        (length_words,) = struct.unpack_from(">i", shp, offset + 4)
        (shape_type,) = struct.unpack_from("<i", shp, offset + 8)
        if shape_type == 0:
            yield []
        elif shape_type in (5, 15, 25):
            ring_count, point_count = struct.unpack_from("<2i", shp, offset + 44)
            ring_starts = np.frombuffer(shp, "<i4", ring_count, offset + 52)
            coordinates = np.frombuffer(
                shp, "<f8", 2 * point_count, offset + 52 + 4 * ring_count
            )
            yield np.split(coordinates.copy(), 2 * ring_starts)[1:]
        else:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        offset += 8 + 2 * max(length_words, 2)


def _parse_dbf_attributes(dbf: bytes) -> Iterator[dict[str, str | None]]:
    record_count, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    field_slices, start = {}, 1
    for offset in range(32, header_size - 32, 32):
        if dbf[offset] == 0x0D:
            break
        name, width = struct.unpack_from("<11s5xB", dbf, offset)
        field_slices[name.split(b"\0")[0].decode()] = slice(start, start + width)
        start += width
    for index in range(record_count):
        (record,) = struct.unpack_from(
            f"{record_size}s", dbf, header_size + index * record_size
        )
        raw_values = {
            name: record[span].strip(b" \0") for name, span in field_slices.items()
        }
        yield {
            name: value.decode(errors="replace") or None
            for name, value in raw_values.items()
        }
