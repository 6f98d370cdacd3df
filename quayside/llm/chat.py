"""Chat formatting that learns where a template puts each turn by rendering prefixes.

The template is any function from a list of turns to a text; nothing is known
about it.  Each conversation is rendered turn by turn.  As long as every output
begins with the one before, the new part is the turn's span.  An output that
changes what was already there reveals a template that rewrites history; such a
conversation gets no spans, and the turn that caused the change is reported.
Rendering a turn again with a probe in place of its text shows where inside the
span the text itself lies, which is what the loss mask needs.

Rendering all prefixes takes time in the square of a conversation's turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Opens a turn, ends its role, ends its text.
OPEN, BODY, CLOSE = "<s>", "<m>", "</s>"
PROBE = "\ue000\ue001"

_control = re.compile(r"<(\\*)(s|m|/s)>")
_escaped = re.compile(r"<\\(\\*)(s|m|/s)>")
_turn = re.compile("<s>(.*?)<m>(.*?)</s>", re.DOTALL)

FORMATTED = ("formatted string, spans array<struct<role:string,start:int,end:int,text_start:int,text_end:int>>, "
             "rewritten_by int")


def escape(text: str) -> str:
    """Put a backslash into every control string, also into those that already hold some."""
    return _control.sub(r"<\\\1\2>", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _escaped.sub(r"<\1\2>", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: role and text of each turn, escaped, between control strings."""
    return "".join(f"{OPEN}{escape(role)}{BODY}{escape(text)}{CLOSE}" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that the default template made."""
    return [(unescape(role), unescape(text)) for role, text in _turn.findall(formatted)]


def render_incrementally(turns: list[Turn], template: Template) -> dict:
    """Output, span of each turn, and the number of the first turn that rewrote earlier output, if any."""
    before, spans, rewritten_by = template([]) if turns else "", [], None
    for k, (role, text) in enumerate(turns):
        now = template(turns[:k + 1])
        if rewritten_by is None:
            probed = template([*turns[:k], (role, PROBE)])
            start = probed.find(PROBE, len(before))
            end = len(now) - (len(probed) - start - len(PROBE))
            same = now[:start] == probed[:start] and now[end:] == probed[start + len(PROBE):]
            if not now.startswith(before) or start < 0 or end < start or not same:
                rewritten_by = k
            else:
                spans.append({"role": role, "start": len(before), "end": len(now), "text_start": start, "text_end": end})
        before = now
    return {"formatted": before, "spans": spans if rewritten_by is None else None, "rewritten_by": rewritten_by}


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation: conv_id, formatted, spans, rewritten_by.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Null
    roles and texts count as empty.  Repeated turn numbers all stay, ordered by
    role and text, so the result does not depend on the order of rows.  Spans
    are in characters of ``formatted``; ``rewritten_by`` counts turns from 0.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = [render_incrementally([(t["role"], t["text"]) for t in c], template) for c in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *(pa.array([r[name] for r in rows], kind) for name, kind in (
                    ("formatted", pa.string()),
                    ("spans", pa.list_(pa.struct([("role", pa.string()), *((n, pa.int32()) for n in ("start", "end", "text_start", "text_end"))]))),
                    ("rewritten_by", pa.int32())))], names=["conv_id", "formatted", "spans", "rewritten_by"])

    return grouped.mapInArrow(work, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {FORMATTED}")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, spans in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "formatted", "spans"))):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["text_start"]:s["text_end"]]) for s in spans or [] if s["role"] == "assistant")
            rows.append({"conv_id": key, "n_turns": len(turns),
                         "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                         "formatted_chars": len(text)})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back: turns and the text under the loss mask."""
    return format_conversations(turns).mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
