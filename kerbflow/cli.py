"""Command-line interface. Run with ``python -m kerbflow COMMAND ...`` or ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbflow.model.forecasting import STANDARD_SETTINGS, TUNED_SETTINGS
from kerbflow.model.weights import load_weights
from kerbflow.operators.sensor_graph import StreetRule
from kerbflow.operators.triples import deduplicate_triples
from kerbflow.plans import (
    evaluation,
    features,
    feed,
    flows,
    forecasts,
    links,
    live,
    maps,
    refresh,
    store,
    streets,
)
from kerbflow.session import build_session
from kerbflow.sources import geojson, ntriples, prediction_csv, topics
from kerbflow.sources.endpoints import HttpSender
from kerbflow.sources.outputs import load, save
from kerbflow.sources.tables import SCHEMAS, read_table, stream_table
from kerbflow.streaming.ingest import (
    IngestService,
    merge_flow_by_date,
    open_graph_store,
)
from kerbflow.streaming.queries import monitor_query, start_query

JOB_MODULES = (
    feed,
    flows,
    live,
    streets,
    links,
    store,
    features,
    forecasts,
    evaluation,
    maps,
    refresh,
)

_NAMED_VALUES = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a single job on a directory of input tables."""
    job = jobs()[options.job]
    job_kwargs = {name: json.loads(value) for name, value in options.set}
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = options.output
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.output:
        save(result_df, f"{options.output}/result")
    else:
        result_df.show(truncate=False)


def _relay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish feed records to a topic as a batch, or as a stream if a checkpoint is given."""
    kafka_args = options.kafka, options.topic, dict(options.kafka_option)
    if options.checkpoint:
        records_df = stream_table(spark, options.data_dir, "feed_records")
        if options.kafka:
            writer = topics.build_kafka_writer(records_df, *kafka_args)
        else:
            writer = topics.build_folder_writer(records_df, options.topic)
        start_query(writer, options.checkpoint, options.interval).awaitTermination()
    elif options.kafka:
        topics.publish_to_kafka(
            read_table(spark, options.data_dir, "feed_records"), *kafka_args
        )
    else:
        topics.publish_to_folder(
            read_table(spark, options.data_dir, "feed_records"), options.topic
        )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume a topic, compute net flow and update the stores."""
    features_df = geojson.read_street_file(
        spark, options.streets, options.feature_collection
    )
    service = IngestService(
        spark,
        options.folder,
        geojson.valid_streets(features_df),
        options.street_rule,
        timeseries_database=_create_http_sender(
            options.timeseries_url, options.timeseries_auth
        ),
        graph_database=_create_http_sender(options.graph_url, options.graph_auth),
    )
    if options.start_from:
        service.start_from(
            _read_triples(spark, options.start_from, f"{options.folder}/import")
        )
    if options.kafka:
        kafka_options = dict(options.kafka_option)
        messages_df = topics.subscribe_to_kafka(
            spark, options.kafka, options.topic, kafka_options
        )
    else:
        messages_df = topics.read_folder(spark, options.topic, streaming=True)
    monitor_query(service.start(messages_df, options.interval))


def _read_triples(spark: SparkSession, path: str, import_dir: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["store_triples"]).parquet(path)
    ntriples.import_lines(ntriples.read_statements(spark, path), import_dir)
    return load(spark, f"{import_dir}/triples")


def _create_http_sender(
    url: str | None, authorization_file: Path | None
) -> HttpSender | None:
    """Create a sender, reading credentials from a file to hide them from process lists and logs."""
    authorization = (
        authorization_file.read_text().strip() if authorization_file else None
    )
    return HttpSender(url, authorization) if url else None


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge flows ingested since the last compaction into date partitions."""
    merge_flow_by_date(spark, options.folder)


def _dump(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the ingest graph store as N-Triples."""
    triples_df = open_graph_store(spark, options.folder).triples()
    ntriples.write_statements(deduplicate_triples(triples_df), options.output)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import N-Triples files into a graph store, quarantining malformed lines."""
    ntriples.import_lines(ntriples.read_statements(spark, options.dump), options.output)


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train on ingested data, and publish metrics, predictions and map layers."""
    settings = TUNED_SETTINGS if options.tuned else STANDARD_SETTINGS
    triples_df = open_graph_store(spark, options.folder).triples()
    refresh.train_and_publish(
        triples_df, options.output, settings, test_only=not options.all_sensors
    )
    load(spark, f"{options.output}/metrics").show()


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast every sensor's next flow with saved weights, and publish the map layers."""
    triples_df = open_graph_store(spark, options.folder).triples()
    refresh.predict_and_publish(
        triples_df, load_weights(load(spark, options.weights)), options.output
    )


def _map(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build map layers from a predictions CSV."""
    maps.write_map_layers(prediction_csv.read_lines(spark, options.csv), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kerbflow", description="Road-sensor analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(name: str, handler: Callable, with_topic: bool = False) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        if with_topic:
            subparser.add_argument(
                "topic", help="a topic folder, or with --kafka a topic's name"
            )
            subparser.add_argument(
                "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
            )
            subparser.add_argument(
                "--kafka-option", **_NAMED_VALUES, help="a connector option"
            )
        return subparser.add_argument

    add_arg = add_command("run", _run)
    add_arg("job", choices=jobs(), metavar="job", help="see the list command")
    add_arg("data_dir", help="the folder of input tables")
    add_arg("--output", help="where to write; without it, the first rows are shown")
    add_arg(
        "--set",
        **_NAMED_VALUES,
        help="give one of the job's parameters a value in JSON",
    )

    add_arg = add_command("relay", _relay, with_topic=True)
    add_arg("data_dir", help="the folder that holds feed_records.parquet")
    add_arg(
        "--checkpoint",
        metavar="FOLDER",
        help="publish only what is new since the last run",
    )
    add_arg(
        "--interval",
        help="with --checkpoint, keep running with a batch every '1 minute'",
    )

    add_arg = add_command("ingest", _ingest, with_topic=True)
    add_arg("folder", help="where the checkpoint and the stores live")
    add_arg("--streets", required=True, help="GeoJSON files with one feature per line")
    add_arg(
        "--feature-collection", action="store_true", help="they are collections instead"
    )
    add_arg(
        "--street-rule",
        type=StreetRule,
        choices=StreetRule,
        default=StreetRule.DISTANCE,
    )
    add_arg(
        "--start-from",
        metavar="TRIPLES",
        help="N-Triples or NAME.parquet to start the graph",
    )
    add_arg(
        "--interval", help="keep running, with a batch every '1 minute' or the like"
    )
    for database, protocol in {
        "timeseries": "line protocol",
        "graph": "SPARQL updates",
    }.items():
        add_arg(
            f"--{database}-url",
            metavar="URL",
            help=f"also post each batch as {protocol}",
        )
        add_arg(
            f"--{database}-auth",
            metavar="FILE",
            type=Path,
            help="its Authorization header",
        )

    add_arg = add_command("compact", _compact)
    add_arg("folder", help="the ingest folder")

    add_arg = add_command("dump", _dump)
    add_arg("folder", help="the ingest folder")
    add_arg("output", help="where to write")

    add_arg = add_command("import", _import)
    add_arg("dump", help="an N-Triples file, or a folder of them")
    add_arg("output", help="where to write")

    add_arg = add_command("forecast", _forecast)
    add_arg("folder", help="the ingest folder")
    add_arg("output", help="where to write")
    add_arg("--tuned", action="store_true", help="use the settings that learn faster")
    add_arg(
        "--all-sensors", action="store_true", help="export more than the test sensors"
    )

    add_arg = add_command("predict", _predict)
    add_arg("folder", help="the ingest folder")
    add_arg("weights", help="the model/weights folder that forecast wrote")
    add_arg("output", help="where to write")

    add_arg = add_command("map", _map)
    add_arg("csv", help="a CSV file, or a folder of them")
    add_arg("output", help="where to write")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in jobs().items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    options.action(spark or build_session(), options)
