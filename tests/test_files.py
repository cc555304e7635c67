"""Tests for job outputs and write/read round trips."""

import json
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from kerbflow.operators.readings import parse_messages
from kerbflow.operators.triples import merge_triples
from kerbflow.plans import (
    evaluation,
    features,
    feed,
    flows,
    links,
    maps,
    store,
    streets,
)
from kerbflow.plans.inputs_sql import PREDICTIONS, band
from kerbflow.plans.links_sql import SENSOR_GRAPH_BUILD
from kerbflow.sources import geojson, ntriples, prediction_csv, topics
from kerbflow.sources.flow_table import read_flow, upsert_flow
from kerbflow.sources.outputs import load, save
from kerbflow.sources.tables import SCHEMAS, read_table
from tests.builders import XSD, at, feature, payload, write_tables
from tests.comparison import assert_same_rows, collect_rows


def test_relay_publishes_all_records_unchanged(spark, data_dir):
    published = feed.feed_relay_publish(spark, data_dir).toArrow()
    assert_same_rows(
        published.drop_columns("payload"), read_table(spark, data_dir, "feed_records")
    )
    assert all(
        isinstance(json.loads(text), dict) for text in published["payload"].to_pylist()
    )


def test_relay_publishes_exactly_once_across_restarts(
    spark, data_dir, empty_dir, tmp_path
):
    duplicates_dir = write_tables(tmp_path, feed_records=[(None,) * 7] * 2)
    for input_dir, expected_runs in (
        (data_dir, {1, 2}),
        (duplicates_dir, {1, 2}),
        (empty_dir, set()),
    ):
        published = feed.stream_feed_relay(spark, input_dir).toArrow()
        records = published.drop_columns(["payload", "run_no"])
        assert_same_rows(records, read_table(spark, input_dir, "feed_records"))
        assert set(published["run_no"].to_pylist()) == expected_runs


def test_converts_kafka_rows_to_messages(spark):
    text = payload((1.0, 2.0), "Dust in µg", 3, "10:00:00")
    kafka_df = spark.createDataFrame([(text.encode(),)], "value binary").selectExpr(
        "value", "TIMESTAMP '2025-05-13 10:00:05Z' AS timestamp"
    )
    assert collect_rows(topics.from_topic_rows(kafka_df, "timestamp")) == [
        (at("10:00:05"), text)
    ]


def test_truncated_messages_are_not_parsed_as_objects(spark):
    # Truncate a synthetic message at every possible offset.
    text = (
        '{"x": 1.5, "units": "a\\"}", "extra": {"val": [1, {}]}, "val": "NaN", "y": 2}'
    )
    malformed = [text[:length] for length in range(len(text))] + [
        text.replace('"NaN"', "NaN")
    ]
    parsed = parse_messages(
        spark.createDataFrame([(p,) for p in [*malformed, text]], ["payload"])
    )
    assert collect_rows(
        parsed.filter("is_object OR x IS NOT NULL").select("payload")
    ) == [(text,)]


def test_rejects_trailing_text_after_json_object(spark):
    # These suffixes are crafted to close the array that the parser wraps its input in.
    suffixes = [',{"x":2}]', ",null] junk", ",{}]", "]", ",{}"]
    payloads = [('{"x":1,"reading":"Plates In"}' + suffix,) for suffix in suffixes]
    parsed = parse_messages(spark.createDataFrame(payloads, ["payload"]))
    assert collect_rows(parsed.select("is_object", "x")) == [(False, None)] * len(
        suffixes
    )
    feature_rows = [(feature([[0, 0], [1, 1]]) + suffix,) for suffix in suffixes]
    problems = geojson.parse_features(
        spark.createDataFrame(feature_rows, ["feature"])
    ).select("problem")
    assert collect_rows(problems) == [("not_object",)] * len(suffixes)


def test_accepted_and_quarantined_counts_sum_to_input_count(
    spark, data_dir, sql, tmp_path
):
    rejected = feed.message_quarantine(spark, data_dir, str(tmp_path))
    counts = dict(load(spark, f"{tmp_path}/counts").collect())
    assert [(sum(counts.values()),)] == sql("SELECT count(*) FROM sensor_messages")
    assert sum(counts.values()) - counts["accepted"] == rejected.count()


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path)
    save(spark.range(2), path)
    with pytest.raises(PySparkException, match="simulated crash"):
        save(
            spark.range(5).selectExpr("IF(id < 4, id, raise_error('simulated crash'))"),
            path,
        )
    assert load(spark, path).count() == 2
    save(spark.range(3), path)
    assert load(spark, path).count() == 3


def test_backfill_rerun_replaces_previous_output(spark, small_dir, tmp_path):
    first_run = flows.minute_flow_backfill(spark, small_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        flows.minute_flow_backfill(spark, small_dir, str(tmp_path)), first_run
    )
    partitions = {
        f"flow_date={start.date()}" for start in first_run["window_start"].to_pylist()
    }
    assert {
        path.name for path in (tmp_path / "flow").glob("version=2/flow_date=*")
    } == partitions


def test_upsert_is_idempotent_and_skips_unaffected_partitions(
    spark, data_dir, tmp_path
):
    path = f"{tmp_path}/flow"
    merged = (
        flows.flow_backfill_upsert(spark, data_dir, str(tmp_path))
        .drop("outcome")
        .toArrow()
    )
    second_upsert = upsert_flow(flows.net_flow(spark, data_dir), path)
    assert {row.outcome for row in second_upsert.collect()} == {"kept", "unchanged"}
    assert_same_rows(read_flow(spark, path).select(*merged.column_names), merged)
    assert len(list(Path(path).glob("*/flow_date=2025-03-11"))) == 1


def test_connection_refresh_writes_expected_links(spark, data_dir, sql, tmp_path):
    links.connection_refresh(spark, data_dir, str(tmp_path))
    expected = sql(f"SELECT src, dst FROM ({SENSOR_GRAPH_BUILD})")
    assert_same_rows(load(spark, f"{tmp_path}/links"), expected)


def test_merge_triples_is_idempotent(spark, small_dir):
    merged = store.entry_triples_merge(spark, small_dir)
    remerged = merge_triples(merged, merged.filter("origin != 'stored'"))
    assert (
        remerged.count() == merged.count()
        and remerged.filter("origin = 'new'").isEmpty()
    )


def test_read_dump_parses_external_export_and_raises_on_malformed_input(
    spark, tmp_path
):
    statements = [
        "# A made-up export",
        "",
        "<s> <p> <o> .",
        '<s>\t<p>  "1.5"^^<float>.\r',
        r'<s> <p> "caf\u00E9 \"a\"^^<b> \\n\n" .',
        '<s> <p> "" .',
    ]
    dump = tmp_path / "store.nt"
    dump.write_text("\n".join(statements))
    xsd_string = f"{XSD}string"
    objects = [
        ("o", None),
        ("1.5", "float"),
        ('café "a"^^<b> \\n\n', xsd_string),
        ("", xsd_string),
    ]
    assert_same_rows(
        ntriples.read_dump(spark, str(dump)), [("s", "p", *term) for term in objects]
    )

    dump.write_text('<s> <p> "cut off')
    with pytest.raises(PySparkException, match="cut off"):
        ntriples.read_dump(spark, str(dump)).collect()


def test_import_accepts_arbitrary_triples_and_quarantines_malformed_lines(
    spark, tmp_path
):
    long_literal = 'a\\"' * 50_000
    valid = {
        '<s><p>"Zähler"@de-CH.#"made up" .': (
            "s",
            "p",
            "Zähler",
            "literal",
            None,
            "de-CH",
        ),
        "_:a.b <p> _:c.": ("_:a.b", "p", "_:c", "blank", None, None),
        r"<\u0020> <> <_:o\U0001F600> .": (" ", "", "_:o😀", "iri", None, None),
        r'<s> <p> "\t\'\\u0041\uD83D\uDE00" .': (
            "s",
            "p",
            "\t'\\u0041😀",
            "literal",
            None,
            None,
        ),
        f'<s> <p> "{long_literal}"^^<t> .': (
            "s",
            "p",
            'a"' * 50_000,
            "literal",
            "t",
            None,
        ),
    }
    malformed = {
        '"s" <p> <o> .': "bad_subject",
        "<s> _:p <o> .": "bad_predicate",
        '<s> <p> "cut': "unfinished",
        "<s> <p> <o o> .": "bad_object",
        "<s> <p> <o>@de .": "bad_object",
        r'<s> <p> "\uD800" .': "bad_object",
        r'<s> <p> "\x" .': "bad_object",
    }
    raw_lines = [*valid, *malformed, " # A made-up dump", ""] * 2
    lines = spark.createDataFrame([(text,) for text in raw_lines], ["line"])
    imported = ntriples.import_lines(lines, str(tmp_path))
    assert_same_rows(imported, [(*statement, 2) for statement in valid.values()])
    assert_same_rows(
        load(spark, f"{tmp_path}/rejected"), [(*row, 2) for row in malformed.items()]
    )
    assert load(spark, f"{tmp_path}/triples").filter("datatype IS NULL").count() == 2


def test_illegal_iri_characters_are_escaped_and_round_trip(spark):
    # Intentionally malformed IRIs.
    triple = ("a\nb", "<p>", '\\ "\r', None)
    lines = ntriples.to_statements(
        spark.createDataFrame([triple], SCHEMAS["store_triples"])
    )
    assert collect_rows(lines) == [
        (r"<a\u000Ab> <\u003Cp\u003E> <\u005C\u0020\u0022\u000D> .",)
    ]
    assert collect_rows(ntriples.from_statements(lines)) == [triple]


@pytest.mark.parametrize(
    "folders", ["", "place_id=*/"], ids=["shared files", "folder per place"]
)
def test_street_export_writes_ingestible_geojson(spark, data_dir, tmp_path, folders):
    export_df = streets.street_network_export(
        spark, data_dir, str(tmp_path), bool(folders)
    )
    exported = export_df.collect()
    files = sorted((tmp_path / "streets").glob(f"*/{folders}part-*"))
    written = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(written) == len(exported)
    for street in written:
        assert (street["type"], street["geometry"]["type"]) == ("Feature", "LineString")
        assert (
            list(street["properties"])
            == "place_id link_id u v key oneway length".split()
        )
    place_ids = [
        key
        for key, _ in groupby(street["properties"]["place_id"] for street in written)
    ]
    assert len(place_ids) == len(set(place_ids)) > 1
    loaded = geojson.valid_streets(
        geojson.read_street_file(spark, f"{tmp_path}/streets")
    )
    assert loaded.count() == len({row.link_id for row in exported})


def test_loads_streets_from_feature_collection(spark, tmp_path):
    members = [
        json.loads(feature([[0.1, 2], [3, 4]])),
        json.loads(feature([5, 6], kind="Point")),
    ]
    path = tmp_path / "streets.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": members}, indent=1)
    )
    loaded = geojson.valid_streets(
        geojson.read_street_file(spark, str(path), collection=True)
    )
    assert [row.geometry for row in loaded.collect()] == [[(0.1, 2.0), (3.0, 4.0)]]


def test_every_feature_is_imported_or_rejected(spark, data_dir, sql, tmp_path):
    imported = streets.street_geojson_import(spark, data_dir, str(tmp_path)).select(
        "street_id"
    )
    rejected = load(spark, f"{tmp_path}/rejected").select("street_id")
    assert_same_rows(
        imported.union(rejected), sql("SELECT street_id FROM street_features")
    )


def test_stored_sequences_are_untruncated_and_padded_to_max_length(
    spark, small_dir, tmp_path
):
    features.padded_sequences(spark, small_dir, str(tmp_path))
    rows = load(spark, f"{tmp_path}/sequences").collect()
    assert all(len(row.flows) == row.length for row in rows)
    assert {len(row.inputs) for row in rows} == {max(row.length for row in rows)}


def test_prediction_csv_has_header_and_replaces_previous_export(
    spark, data_dir, small_dir, tmp_path
):
    evaluation.baseline_prediction_export(spark, data_dir, str(tmp_path))
    count = evaluation.baseline_prediction_export(
        spark, small_dir, str(tmp_path)
    ).count()
    files = [
        file.read_text().splitlines() for file in tmp_path.glob("*/version=2/*.csv")
    ]
    assert {lines[0] for lines in files} == {
        "sensor,longitude,latitude,predicted_trafficFlow"
    }
    assert [line[:8] for lines in files for line in lines[1:]] == ["<http://"] * count


def test_prediction_csv_round_trips_special_characters_in_sensor_name(spark, tmp_path):
    # A synthetic name containing every character that needs CSV quoting.
    rows = [('a,"b"\\\nc', None, -1.5e-9, 0.1 + 0.2)]
    schema = "sensor string, longitude double, latitude double, predicted_flow double"
    prediction_csv.write_predictions(spark.createDataFrame(rows, schema), str(tmp_path))
    assert collect_rows(prediction_csv.read_predictions(spark, str(tmp_path))) == rows


def test_map_layers_account_for_every_prediction_line(spark, data_dir, sql, tmp_path):
    markers = maps.prediction_map_layers(spark, data_dir, str(tmp_path))
    assert_same_rows(
        markers.drop("popup"),
        sql(f"""WITH {PREDICTIONS}
            SELECT line_id, sensor, latitude, longitude, predicted_flow, {band("predicted_flow")},
                search_label, avg(latitude) OVER (), avg(longitude) OVER ()
            FROM predictions"""),
    )
    for row in markers.collect():
        assert row.sensor in row.popup and row.search_label in row.popup
    invalid = load(spark, f"{tmp_path}/map/invalid_lines").select("line_id")
    all_line_ids = sql("SELECT line_id FROM prediction_lines")
    assert_same_rows(markers.select("line_id").union(invalid), all_line_ids)
    heat_points = load(spark, f"{tmp_path}/map/heat_points")
    assert_same_rows(heat_points, maps.heat_points(spark, data_dir))
