"""Conversations rebuilt from an event log and written in one chat template.

The log says how each conversation came about: messages, pieces streamed onto
them, edits, and answers generated anew. Its events fold into final messages,
which become one text with the stretches to train on.

A text begins with ``<s>``; a turn is ``[INST]role[/INST]text</s>``. A backslash
breaks up any of these control strings inside a role or text, so a turn can't
forge another one, and ``read`` gives every turn back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
BEFORE_CONTROL = re.compile(r"\\|(?<=<)(?=/?s>)|(?<=\[)(?=/?INST\])")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string and before each backslash."""
    return BEFORE_CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of some turns (role, text), and where in it the texts of the trained role stand."""
    parts, loss, at = ["<s>"], [], 3
    for role, text in turns:
        head, body = f"[INST]{escape(role)}[/INST]", escape(text)
        if role == TRAINED_ROLE:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, "</s>"
        at += len(head) + len(body) + 4
    return "".join(parts), loss


def read(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    turns = (t.removeprefix("[INST]").split("[/INST]") for t in formatted[3:].split("</s>")[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id``, ``seq``, ``role``, ``text`` of a log ``conv_id, seq, kind, target, role, text``.

    A ``message`` event begins a message. The others change the one that began at
    ``target``: ``delta`` adds its text, ``edit`` puts its text in place of all
    so far, and ``regenerate`` does so with an answer that begins anew (its text
    may be null, deltas follow). Null texts count as empty. Events of one ``seq``
    apply in the order of kind, then text. Events without such a message have no
    effect; repeated events apply each.
    """
    events = events.withColumn("text", F.coalesce("text", F.lit("")))
    changes = events.where("kind <> 'message'").select("conv_id", "target", "seq", "kind", "text")
    resets = (changes.where("kind <> 'delta'").groupBy("conv_id", "target")
              .agg(F.max(F.struct("seq", "kind", "text")).alias("reset")))
    # What a later edit or regeneration has replaced is dropped before anything is gathered.
    tails = (changes.join(resets, ["conv_id", "target"], "left")
             .where("reset is null or (kind = 'delta' and seq > reset.seq)").groupBy("conv_id", "target")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("seq", "text"))), lambda d: d["text"]), "")
                  .alias("tail")))
    whole = F.concat(F.coalesce("reset.text", "text"), F.coalesce("tail", F.lit("")))
    starts = events.where("kind = 'message'").select("conv_id", F.col("seq").alias("target"), "role", "text")
    return (starts.join(resets, ["conv_id", "target"], "left").join(tails, ["conv_id", "target"], "left")
            .select("conv_id", F.col("target").alias("seq"), "role", whole.alias("text")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` for messages ``conv_id, seq, role, text``.

    ``loss`` holds start and stop, in code points, of each text to train on.
    Messages go by ``seq``, then role, then text; a null role or text counts as
    empty. An empty table gives an empty result.
    """
    turn = F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kind = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render([(t["role"], t["text"]) for t in turns]) for turns in batch.column(1).to_pylist()]
            spans = pa.array([[{"start": a, "stop": b} for a, b in loss] for _, loss in done],
                             pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in done], pa.string()), spans],
                                             names=["conv_id", "formatted", "loss"])

    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInArrow(run, f"conv_id {kind}, formatted string, loss array<struct<start:bigint,stop:bigint>>"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the text and its loss spans alone."""
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, turns = row["formatted"], read(row["formatted"])
                trained = "".join(unescape(text[s["start"] : s["stop"]]) for s in row["loss"])
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                             "turns_sha256": _digest("".join(f"{role}\n{own}\n" for role, own in turns)),
                             "loss_chars": len(trained), "loss_sha256": _digest(trained), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                batch.schema.field("conv_id"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """Format finished conversations (``conv_id, turn, role, text``: every row one message) and read them back."""
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                                  F.lit(None).cast("long").alias("target"), "role", "text")
    return read_back(format_conversations(fold_events(events)))
