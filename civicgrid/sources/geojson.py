"""GeoJSON I/O for feature collections and newline-delimited features.

A collection is split into one JSON string per feature and each is parsed separately, so a malformed
feature cannot invalidate its file. Only the required members are read. They are parsed as variants
and cast afterwards, since properties are free-form and geometries nest to different depths.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.operators.relational import with_columns_evaluated_once
from civicgrid.sources.files import read_folder

GEOMETRY_SCHEMA = "geometry struct<type: variant, coordinates: variant>"
HEX_PROPERTIES = {
    "index": "string",
    "centroid_lat": "double",
    "centroid_lon": "double",
    "resolution": "int",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in ``folder`` as one row with ``file_name`` and ``geojson``."""
    return read_folder(spark, folder).selectExpr(
        "file_name", "string(file_bytes) AS geojson"
    )


def explode_features(
    documents_df: DataFrame, property_types: Mapping[str, str]
) -> DataFrame:
    """Return one row per feature: ``file_name``, ``feature_no``, typed properties and ``geometry``.

    A document that is not valid JSON produces a single row with the error in ``problem`` instead.
    """
    # The parser stops after the first value, so wrap the document to reject trailing text too.
    wrapped_json = F.concat(
        F.lit('{"document":'), F.col("geojson"), F.lit(',"whole":true}')
    )
    schema = "document struct<features: array<string>>, whole boolean, malformed string"
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"}
    parsed_df = with_columns_evaluated_once(
        documents_df, _json=F.from_json(wrapped_json, schema, options)
    )
    is_valid_sql = "_json.whole AND _json.malformed IS NULL"
    features_df = parsed_df.selectExpr(
        "file_name",
        f"IF({is_valid_sql}, NULL, 'not valid GeoJSON') AS problem",
        f"IF({is_valid_sql}, _json.document.features, NULL) AS features",
    ).selectExpr("file_name", "problem", "posexplode_outer(features)")
    return _parse_features(
        features_df.filter("pos IS NOT NULL OR problem IS NOT NULL").selectExpr(
            "file_name", "problem", "pos + 1 AS feature_no", "col AS feature"
        ),
        property_types,
    )


def read_feature_lines(
    spark: SparkSession, path: str, property_types: Mapping[str, str]
) -> DataFrame:
    """Read typed properties and ``geometry`` from splittable, newline-delimited GeoJSON."""
    return _parse_features(
        spark.read.text(path).selectExpr("value AS feature"), property_types
    )


def write_feature_lines(
    df: DataFrame, property_cols: Sequence[str], folder: str
) -> None:
    """Write each row's ``property_cols`` and ``geometry`` as one newline-delimited feature."""
    features_df = df.select(
        F.lit("Feature").alias("type"),
        F.struct(*property_cols).alias("properties"),
        "geometry",
    )
    features_df.write.json(folder, ignoreNullFields=False)


def geometry_type() -> Column:
    """Return the declared type of ``geometry``, or null if it is missing."""
    return F.try_variant_get("geometry.type", "$", "string")


def geometry_to_shape() -> Column:
    """Convert ``geometry`` to a cleaned shape; empty unless it is a Polygon or MultiPolygon."""
    polygon_type = "array<array<array<double>>>"
    coordinates_sql = f"""CASE try_variant_get(geometry.type, '$', 'string')
        WHEN 'Polygon' THEN array(try_variant_get(geometry.coordinates, '$', '{polygon_type}'))
        WHEN 'MultiPolygon' THEN try_variant_get(geometry.coordinates, '$', 'array<{polygon_type}>')
        END"""
    return shapes.clean_shape(
        _transform_vertices_sql(
            coordinates_sql, "struct(get(v, 0) AS x, get(v, 1) AS y)"
        )
    )


def shape_to_multipolygon(shape: str) -> Column:
    """Convert a shape to a MultiPolygon ``geometry`` for :func:`write_feature_lines`."""
    coordinates_sql = _transform_vertices_sql(shape, "array(v.x, v.y)")
    return F.expr(f"struct('MultiPolygon' AS type, {coordinates_sql} AS coordinates)")


def polygon(shape: str) -> Column:
    """Convert a single-polygon shape to a Polygon; see :func:`shape_to_multipolygon`."""
    coordinates_sql = _transform_vertices_sql(shape, "array(v.x, v.y)")
    return F.expr(f"struct('Polygon' AS type, {coordinates_sql}[0] AS coordinates)")


def _transform_vertices_sql(polygons_sql: str, vertex_sql: str) -> str:
    return f"transform({polygons_sql}, p -> transform(p, r -> transform(r, v -> {vertex_sql})))"


def _parse_features(
    features_df: DataFrame, property_types: Mapping[str, str]
) -> DataFrame:
    """Replace the ``feature`` JSON column with its parsed ``geometry`` and typed properties."""

    def cast_property(name: str, data_type: str) -> Column:
        raw_value = F.col("_given.properties")[name]
        if data_type == "string":
            return F.try_variant_get(raw_value, "$", data_type)
        # Cast from the JSON text: a quoted "8" is not a number, 8e0 is an integer and 8.5 is not.
        if data_type == "double":
            return F.to_json(raw_value).try_cast(data_type)
        decimal_value = F.to_json(raw_value).try_cast("decimal(38, 18)")
        return F.when(decimal_value % 1 == 0, decimal_value.try_cast(data_type))

    fields_ddl = ", ".join(f"`{name}`: variant" for name in property_types)
    parsed_df = with_columns_evaluated_once(
        features_df, _given=F.from_json("feature", f"properties struct<{fields_ddl}>")
    )
    typed_cols = {
        name: cast_property(name, data_type)
        for name, data_type in property_types.items()
    }
    geometry = F.from_json("feature", GEOMETRY_SCHEMA)["geometry"]
    return parsed_df.withColumns({"geometry": geometry, **typed_cols}).drop(
        "feature", "_given"
    )
