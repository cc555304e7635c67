"""Read and write streets as GeoJSON LineString features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import (
    MAX_LATITUDE,
    MAX_LONGITUDE,
    TILE_PIXELS,
    bounding_box,
    mercator_pixels,
)
from kerbflow.functions.text import with_json_object
from kerbflow.operators.ordering import rank_rows
from kerbflow.operators.skew import skew_join
from kerbflow.sources.folders import list_glob_captures
from kerbflow.sources.outputs import publish, resolve_latest_version
from kerbflow.sources.tables import empty_table

TILE_ZOOM = 12
STREETS_PER_FILE = 1_000

_TILE = ["tile_x", "tile_y"]
_TILE_FILE = [*_TILE, "file_no"]

_FEATURE_TYPE = """struct<
    properties: struct<
        place_id: bigint, link_id: bigint,
        u: bigint, v: bigint, key: bigint, oneway: boolean, length: double
    >,
    geometry: struct<type: string, coordinates: array<array<double>>>
>"""

# Maps column names to GeoJSON property names where they differ.
_PROPERTY_NAMES = {"link_key": "key", "length_m": "length"}
_PLACE_PROPERTY = r'"place_id":-?\d+,'


def parse_features(features: DataFrame) -> DataFrame:
    """Parse each ``feature`` into property columns, ``geometry`` and a ``problem`` error code.

    A valid street is a LineString of two or more positions and has a null ``problem``. Properties
    of the wrong type become null without invalidating the feature.
    """
    is_valid_vertex = f"""size(pair) = 2
        AND abs(get(pair, 0)) <= {MAX_LONGITUDE} AND abs(get(pair, 1)) <= {MAX_LATITUDE}"""
    return with_json_object(
        features, "parsed", F.col("feature"), _FEATURE_TYPE
    ).selectExpr(
        *features.columns,
        "parsed.properties.place_id",
        "parsed.properties.link_id",
        "parsed.properties.u",
        "parsed.properties.v",
        "parsed.properties.key AS link_key",
        "parsed.properties.oneway",
        "parsed.properties.length AS length_m",
        """transform(
            parsed.geometry.coordinates,
            pair -> named_struct('lon', get(pair, 0), 'lat', get(pair, 1))
        ) AS geometry""",
        f"""CASE
            WHEN parsed IS NULL THEN 'not_object'
            WHEN NOT parsed.geometry.type <=> 'LineString' THEN 'not_line'
            WHEN forall(parsed.geometry.coordinates, pair -> {is_valid_vertex}) IS NOT TRUE THEN 'bad_vertex'
            WHEN size(parsed.geometry.coordinates) < 2 THEN 'too_short'
        END AS problem""",
    )


def valid_streets(features: DataFrame) -> DataFrame:
    """Return (street_id, geometry) for each feature that passes validation."""
    return (
        parse_features(features)
        .filter("problem IS NULL")
        .select("street_id", "geometry")
    )


def write_features(
    streets: DataFrame, path: str, folder_per_place: bool = False
) -> None:
    """Write streets as newline-delimited GeoJSON features, sorted by place.

    Every column except ``geometry`` becomes a property. Unlike a FeatureCollection, this format
    supports parallel reads and writes: a large place spans several files, and small ones share one.
    ``folder_per_place`` partitions by ``place_id`` instead, which only suits low cardinality.
    """
    feature_json = _feature_to_json(streets.drop("geometry").columns)
    sorted_streets = streets.orderBy("place_id", "link_id")
    if folder_per_place:
        publish(
            sorted_streets.select("place_id", feature_json),
            path,
            "text",
            partition_by="place_id",
        )
    else:
        publish(sorted_streets.select(feature_json), path, "text")


def write_tiles(
    streets: DataFrame,
    path: str,
    zoom: int = TILE_ZOOM,
    per_file: int = STREETS_PER_FILE,
) -> None:
    """Write unclipped streets as FeatureCollections, partitioned by their first vertex's map tile.

    Each file holds up to ``per_file`` streets ordered by ``street_id``, which becomes the feature
    ID. Other non-geometry columns become properties. A global ranking spreads dense tiles across
    tasks to avoid skew.
    """
    first_vertex = F.col("geometry")[0]
    pixels = mercator_pixels(first_vertex["lon"], first_vertex["lat"], zoom)
    properties = streets.drop("street_id", "geometry").columns
    features = streets.select(
        *(
            F.floor(pixel / TILE_PIXELS).alias(name)
            for name, pixel in zip(_TILE, pixels)
        ),
        "street_id",
        _feature_to_json(properties, F.col("street_id").alias("id")).alias("text"),
    )
    ranked = rank_rows(features, *_TILE, "street_id").rows
    tile_offsets = ranked.groupBy(*_TILE).agg(F.min("rank").alias("first_rank"))
    features_json = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "text")))["text"], ","
    )
    collections = (
        skew_join(ranked, tile_offsets, _TILE)
        .groupBy(
            *_TILE, F.expr(f"int((rank - first_rank) div {per_file})").alias("file_no")
        )
        .agg(
            F.format_string(
                '{"type":"FeatureCollection","features":[%s]}', features_json
            )
        )
    )
    publish(collections, path, "text", partition_by=_TILE_FILE)


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    """Read each :func:`write_tiles` file as a row with its ``geojson``, counts and bounding box."""
    folder = resolve_latest_version(spark, path)
    schema = "value string, tile_x bigint, tile_y bigint, file_no int"
    if list_glob_captures(spark, folder, "tile_x=*"):
        files = spark.read.schema(schema).text(folder, wholetext=True)
    else:
        files = empty_table(spark, schema)
    collection_schema = f"struct<features: array<{_FEATURE_TYPE}>>"
    coords = "flatten(parsed.features.geometry.coordinates)"
    return (
        with_json_object(files, "parsed", F.col("value"), collection_schema)
        .withColumn(
            "points",
            F.expr(f"transform({coords}, p -> struct(p[0] AS lon, p[1] AS lat))"),
        )
        .select(
            *_TILE_FILE,
            F.size("parsed.features").cast("long").alias("feature_count"),
            F.size("points").cast("long").alias("vertex_count"),
            *bounding_box("points"),
            F.col("value").alias("geojson"),
        )
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the output of :func:`write_features`."""
    # JSON doesn't support NaN or infinity, so non-finite lengths are serialised as strings.
    fallback_length = F.get_json_object("feature", "$.properties.length").try_cast(
        "double"
    )
    features = parse_features(_read_feature_lines(spark, path))
    return features.withColumn("length_m", F.coalesce("length_m", fallback_length))


def read_street_file(
    spark: SparkSession, path: str, collection: bool = False
) -> DataFrame:
    """Read (street_id, feature) from newline-delimited GeoJSON or FeatureCollection files.

    The files have no IDs, so ``street_id`` is a hash of the feature text. Streets are deduplicated
    across places. A FeatureCollection isn't splittable, so use newline-delimited files for large
    networks.
    """
    if collection:
        documents = spark.read.schema("features array<string>").json(
            path, multiLine=True
        )
        features = documents.select(F.explode("features").alias("feature"))
    else:
        features = _read_feature_lines(spark, path)
    streets = features.select(
        F.regexp_replace("feature", _PLACE_PROPERTY, "").alias("feature")
    )
    return streets.distinct().select(
        F.xxhash64("feature").alias("street_id"), "feature"
    )


def _feature_to_json(properties: list[str], *extra_fields: Column) -> Column:
    property_cols = [
        F.col(column).alias(_PROPERTY_NAMES.get(column, column))
        for column in properties
    ]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        *extra_fields,
        F.struct(*property_cols).alias("properties"),
        F.struct(
            F.lit("LineString").alias("type"),
            F.expr(
                "transform(geometry, vertex -> array(vertex.lon, vertex.lat)) AS coordinates"
            ),
        ).alias("geometry"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def _read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(
        resolve_latest_version(spark, path), recursiveFileLookup=True
    ).toDF("feature")
