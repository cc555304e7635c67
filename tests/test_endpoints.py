"""Tests for database write requests. The URLs and token are fake; no network calls are made."""

from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from kerbflow.sources import endpoints
from kerbflow.sources.endpoints import HttpSender, send_points, send_triple_changes
from kerbflow.sources.tables import SCHEMAS
from tests.builders import EX, XSD
from tests.recorder import RequestRecorder

URL = "https://series.example/write?db=traffic"


def stub_http_responses(monkeypatch, response_url: str) -> list:
    """Stub ``urlopen`` to respond from ``response_url`` and return the list of captured requests."""
    requests = []

    def urlopen(request, timeout):
        requests.append(request)
        return nullcontext(SimpleNamespace(url=response_url))

    monkeypatch.setattr(endpoints.request, "urlopen", urlopen)
    return requests


def test_post_sets_headers_without_leaking_token(monkeypatch):
    requests = stub_http_responses(monkeypatch, URL)
    sender = HttpSender(URL, "Token made-up")
    sender(b"body", "text/plain")
    (request,) = requests
    assert (request.method, request.full_url, request.data) == ("POST", URL, b"body")
    assert request.headers == {"Content-type": "text/plain"}
    assert request.unredirected_hdrs == {"Authorization": "Token made-up"}
    assert "made-up" not in repr(sender)


def test_redirected_post_raises_error(monkeypatch):
    stub_http_responses(monkeypatch, "https://series.example/login")
    with pytest.raises(OSError, match="redirected"):
        HttpSender(URL)(b"body", "text/plain")


def test_sends_all_points_in_bounded_batches(spark, tmp_path):
    recorder = RequestRecorder(tmp_path / "requests")
    lines_df = spark.range(12_001, numPartitions=1).selectExpr(
        "IF(id = 0, '#', string(id)) AS line"
    )
    send_points(lines_df, recorder.send)
    assert max(map(len, recorder.requests())) == endpoints.LINES_PER_REQUEST
    assert sum(recorder.requests(), []) == [str(i) for i in range(1, 12_001)]


def test_failed_post_fails_job(spark):
    with pytest.raises(PySparkException, match="unknown url type"):
        send_points(
            spark.range(1).selectExpr("'point' AS line"), HttpSender("nowhere:at-all")
        )


def test_flow_upsert_deletes_old_value_before_insert(spark, tmp_path):
    recorder = RequestRecorder(tmp_path / "requests")
    revision = (f"{EX}entry", f"{EX}trafficFlow", "3.0", f"{XSD}float", False)
    changes_df = spark.createDataFrame(
        [revision], f"{SCHEMAS['store_triples']}, deleted boolean"
    )
    send_triple_changes(changes_df, recorder.send)
    assert [" ".join(lines).replace(EX, "") for lines in recorder.requests()] == [
        "DELETE { GRAPH <live> { ?s ?p ?o } } "
        "WHERE { VALUES (?s ?p) { (<entry> <trafficFlow>) } GRAPH <live> { ?s ?p ?o } }",
        f'INSERT DATA {{ GRAPH <live> {{ <entry> <trafficFlow> "3.0"^^<{XSD}float> . }} }}',
    ]
