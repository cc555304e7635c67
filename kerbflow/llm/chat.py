"""Reconstruct conversations from their event logs and render them for training.

An event has a ``conv_id``, the ``turn`` and ``message_id`` of the message it applies to, a
sequence number ``seq``, a ``role``, a ``text`` and one of these ``kind`` values:

- ``message`` or ``edit``: sets the message to ``text``;
- ``regenerate``: resets the message to ``text``, which is usually empty;
- ``delta``: appends ``text``;
- ``delete``: deletes the message, until a later event sets its text again.

Logs are partitioned by conversation, with very long conversations split into parts of consecutive
turns. Replay and rendering then need no further shuffle, and no row or task has to hold a whole
conversation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 256
TRAINED_ROLES = ("assistant",)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")

_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")
_SINGLE_PART_CONDITION = "min(part) <=> max(part) AND count(part) IN (0, count(*))"


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events are deduplicated, and unknown kinds are ignored. Ties on ``seq`` are broken
    deterministically, with deltas last; a null ``seq`` sorts first. A message takes the last
    non-null role among its events. Null roles and texts become empty strings, and null ids and
    turns are treated as regular key values.
    """
    is_delta = F.col("kind") == "delta"
    deduped_events = (
        events.select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .filter(is_delta | F.col("kind").isin(*RESET_EVENT_KINDS))
        .withColumns({"part": _part_index(turns_per_part), "is_delta": is_delta})
        .repartition(*_PART_KEYS)
        .distinct()
    )
    message_window = Window.partitionBy(*_MESSAGE_KEYS)
    step = F.row_number().over(
        message_window.orderBy("seq", "is_delta", "kind", "role", "text")
    )
    last_reset_step = F.max(F.expr("IF(is_delta, 0, step)")).over(message_window)
    return (
        deduped_events.withColumn("step", step)
        .withColumn("stands", F.col("step") >= last_reset_step)
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            F.expr(
                "coalesce(max_by(role, step) FILTER (WHERE role IS NOT NULL), '') AS role"
            ),
            F.expr("collect_list(struct(step, text)) FILTER (WHERE stands) AS pieces"),
            F.expr("any(stands AND kind = 'delete') AS deleted"),
        )
        .filter("NOT deleted")
        .selectExpr(
            *_MESSAGE_KEYS, "role", "array_join(sort_array(pieces).text, '') AS text"
        )
    )


def find_single_part_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id`` and ``part`` for each single-part conversation, without reading text."""
    return (
        events.select("conv_id", _part_index(turns_per_part).alias("part"))
        .groupBy("conv_id")
        .agg(
            F.min("part").alias("part"), F.expr(f"{_SINGLE_PART_CONDITION} AS is_sole")
        )
        .filter("is_sole")
        .select(*_PART_KEYS)
    )


def render_conversations(
    messages: DataFrame, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Render each conversation ``part`` as ``formatted`` text with the ``loss_spans`` to train on.

    The turn template is ``<|im_start|>role\\ntext<|im_end|>\\n``. Turns are ordered by ``turn`` and
    ``message_id``, and a conversation is its parts concatenated in order, with nulls last in both.
    Each span gives the ``start`` and ``length``, in code points, of the escaped text of one message
    whose role is in ``trained_roles``.
    """
    sort_cols = [F.asc_nulls_last("turn"), F.asc_nulls_last("message_id")]
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns_with_offsets = (
        messages.select(*_MESSAGE_KEYS, "role", escape(F.col("text")).alias("body"))
        .withColumn("rendered", F.concat(header, "body", F.lit(TURN_END)))
        .withColumn("length", F.length("body"))
        .withColumn(
            "stop", F.sum(F.length("rendered")).over(running_window) - len(TURN_END)
        )
        .withColumn("start", F.expr("stop - length"))
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("start", "rendered")))
    loss_span = F.when(F.col("role").isin(*trained_roles), F.struct("start", "length"))
    return turns_with_offsets.groupBy(*_PART_KEYS).agg(
        F.array_join(sorted_turns["rendered"], "").alias("formatted"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of unescaped (role, text) structs, one per turn."""
    pattern = rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E"
    return F.zip_with(
        F.regexp_extract_all(formatted, F.lit(pattern), 1),
        F.regexp_extract_all(formatted, F.lit(pattern), 2),
        lambda role, body: F.struct(
            F.url_decode(role).alias("role"), unescape(body).alias("text")
        ),
    )


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss spans."""
    bodies = F.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"].cast("int") + 1, span["length"]),
    )
    return F.array_join(F.transform(bodies, unescape), "")


def escape(text: Column) -> Column:
    """Add one backslash between ``<`` and ``|`` so that the text cannot contain a control token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _part_index(turns_per_part: int) -> Column:
    return F.expr(f"turn div {turns_per_part}")
