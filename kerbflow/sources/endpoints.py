"""Parallel writers for time-series and graph database endpoints.

A *sender* is any picklable callable that sends a request body with a given content type and raises
on failure. A retried task resends its rows, which is safe because writes are idempotent: points are
upserted, and an RDF graph ignores duplicate triples.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from urllib import request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions import vocabulary as terms
from kerbflow.session import register_pickle_by_value
from kerbflow.sources import line_protocol, ntriples

register_pickle_by_value(sys.modules[__name__])

Sender = Callable[[bytes, str], None]

LINES_PER_REQUEST = 5_000

# Updates are scoped to this named graph, so other data in the database is unaffected.
LIVE_GRAPH = f"{terms.EX}live"

_POINTS_TYPE = "text/plain; charset=utf-8"
_UPDATE_TYPE = "application/sparql-update"
_TRIPLE_PATTERN = f"GRAPH <{LIVE_GRAPH}> {{ ?s ?p ?o }}"
_DELETE_TEMPLATE = f"DELETE {{ {_TRIPLE_PATTERN} }} WHERE {{ VALUES (?s ?p) {{\n%s\n}} {_TRIPLE_PATTERN} }}"
_INSERT_TEMPLATE = f"INSERT DATA {{ GRAPH <{LIVE_GRAPH}> {{\n%s\n}} }}"


@dataclass(frozen=True)
class HttpSender:
    """Sender that POSTs to ``url`` with an optional ``Authorization`` header."""

    url: str
    authorization: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, body: bytes, content_type: str) -> None:
        req = request.Request(
            self.url, body, {"Content-Type": content_type}, method="POST"
        )
        if self.authorization:
            req.add_unredirected_header("Authorization", self.authorization)
        with request.urlopen(req, timeout=self.timeout_seconds) as response:
            # urllib drops the body on redirect, so a successful response would mask a lost write.
            if response.url != self.url:
                raise OSError(
                    "The database redirected a write; give its final URL instead"
                )


def send_points(lines: DataFrame, sender: Sender) -> None:
    """Send the line protocol records in the ``line`` column to a time-series database."""
    _send_lines(line_protocol.drop_comment_lines(lines), sender, _POINTS_TYPE, "%s\n")


def send_triple_changes(changes: DataFrame, sender: Sender) -> None:
    """Apply triples with a ``deleted`` flag to a graph database as SPARQL updates.

    Traffic flow is the only mutable property, so its previous value is deleted before the insert.
    """
    to_delete = changes.filter(
        F.col("deleted") | (F.col("predicate") == terms.TRAFFIC_FLOW)
    )
    keys = to_delete.select(
        F.format_string("(<%s> <%s>)", "subject", "predicate").alias("line")
    )
    _send_lines(keys, sender, _UPDATE_TYPE, _DELETE_TEMPLATE)
    _send_lines(
        ntriples.to_statements(changes.filter("NOT deleted")),
        sender,
        _UPDATE_TYPE,
        _INSERT_TEMPLATE,
    )


def _send_lines(
    lines: DataFrame, sender: Sender, content_type: str, template: str
) -> None:
    """Send lines in chunks of up to ``LINES_PER_REQUEST``, each formatted with ``template``."""

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), LINES_PER_REQUEST):
                chunk = batch["line"].slice(start, LINES_PER_REQUEST).to_pylist()
                sender((template % "\n".join(chunk)).encode(), content_type)
            yield pa.record_batch({"sent": [len(batch)]})

    sent_counts = lines.select("line").mapInArrow(send_partition, "sent bigint")
    sent_counts.write.format("noop").mode("append").save()
