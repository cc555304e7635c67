"""Read and write the predictions CSV, produced by the forecast job and consumed by the map job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.columns import with_pushdown_barrier
from kerbflow.functions.geo import is_valid_position
from kerbflow.functions.numbers import NUMBER_PATTERN
from kerbflow.sources.outputs import publish, resolve_latest_version

# CSV column names and types. The sensor IRI is enclosed in angle brackets.
CSV_COLUMNS = {
    "sensor": "string",
    "longitude": "double",
    "latitude": "double",
    "predicted_trafficFlow": "double",
}
CSV_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CSV_COLUMNS.items())

_TEXT_SCHEMA = ", ".join(f"{name} string" for name in CSV_COLUMNS)
_LINE_PATTERN = (
    rf"\A<[^,]*>,{NUMBER_PATTERN},{NUMBER_PATTERN},(?:{NUMBER_PATTERN}|NaN)?\z"
)
_STRIP_BRACKETS_EXPR = "substring(sensor, 2, length(sensor) - 2) AS sensor"


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write (sensor, longitude, latitude, predicted_flow) as a new CSV version, with a header."""
    df = predictions.selectExpr(
        "'<' || sensor || '>'", "longitude", "latitude", "predicted_flow"
    )
    publish(df.toDF(*CSV_COLUMNS), path, "csv", header=True)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_predictions`, failing on malformed records."""
    df = spark.read.csv(
        resolve_latest_version(spark, path),
        schema=CSV_SCHEMA,
        header=True,
        multiLine=True,
        mode="FAILFAST",
    )
    return df.selectExpr(
        _STRIP_BRACKETS_EXPR,
        "longitude",
        "latitude",
        "predicted_trafficFlow AS predicted_flow",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files from any source as (line_id, line_text), for :func:`parse_lines`."""
    return spark.read.text(resolve_latest_version(spark, path)).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into columns, and add ``search_label`` and ``is_valid``.

    A valid line has a sensor, a position, and a prediction that is a number, NaN or empty. Fields
    are parsed as strings first so that the label preserves the original coordinate formatting.
    """
    text = F.col("line_text")
    fields = F.when(
        text.rlike(_LINE_PATTERN), F.from_csv(text, _TEXT_SCHEMA, {"quote": ""})
    )
    return (
        with_pushdown_barrier(lines, "fields", fields)
        .select(*lines.columns, "fields.*")
        .selectExpr(
            *lines.columns,
            _STRIP_BRACKETS_EXPR,
            "concat(latitude, ', ', longitude) AS search_label",
            "try_cast(longitude AS double) AS longitude",
            "try_cast(latitude AS double) AS latitude",
            "try_cast(predicted_trafficFlow AS double) AS predicted_flow",
        )
        .withColumn("is_valid", F.coalesce(is_valid_position(), F.lit(False)))
    )


def valid_predictions(lines: DataFrame) -> DataFrame:
    """Return predictions from valid lines, dropping headers, blank lines and malformed lines."""
    return parse_lines(lines).filter("is_valid").drop("line_text", "is_valid")
