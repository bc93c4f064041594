"""The neighbourhood map: GeoJSON features parsed into one row per feature, in file order.

Geometry becomes ``array<array<array<array<double>>>>`` in MultiPolygon form
(parts, rings, positions, ``[longitude, latitude]``); a Polygon is wrapped as a
one-part list. ``comuna`` is kept as text: a JSON number as its digits, a JSON
string as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriopulse.schemas import GEOMETRY_TYPE


def parse_features(features: DataFrame, feature_col: str = "feature", order_col: str = "feature_pos") -> DataFrame:
    """Feature rows (JSON text plus file position) to (zone_order, nombre, comuna, geometry_type, geometry)."""
    feat = F.col(feature_col)
    gtype = F.get_json_object(feat, "$.geometry.type")
    coords = F.get_json_object(feat, "$.geometry.coordinates")
    as_multi = F.when(gtype == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))).when(
        gtype == "MultiPolygon", coords
    )
    return features.select(
        F.col(order_col).cast("bigint").alias("zone_order"),
        F.get_json_object(feat, "$.properties.nombre").alias("nombre"),
        F.get_json_object(feat, "$.properties.comuna").alias("comuna"),
        gtype.alias("geometry_type"),
        F.from_json(as_multi, GEOMETRY_TYPE).alias("geometry"),
    )


def read_zones_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection file and parse its features in file order."""
    raw = spark.read.text(path, wholetext=True)
    features = raw.select(
        F.posexplode(F.from_json(F.get_json_object("value", "$.features"), "array<string>")).alias(
            "feature_pos", "feature"
        )
    )
    return parse_features(features)


def feature_properties(features: DataFrame, feature_col: str = "feature") -> DataFrame:
    """Property names of each feature, for profiling the map."""
    props = F.from_json(F.get_json_object(feature_col, "$.properties"), "map<string,string>")
    return features.select("*", F.map_keys(props).alias("property_names"))
