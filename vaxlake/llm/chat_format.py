"""Conversations as training texts: rendered by a template, with the places that count for the loss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.chat_templates import Template, unescape
from vaxlake.llm.frames import arrow_map, batch

#: Each turn between tags that name its role; only the assistant's texts are trained on.
TURN_TAGS = """{% for turn in turns %}<turn {{ turn.role | escape }}>
{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}</turn>
{% endfor %}"""
#: What ``TURN_TAGS`` uses to tell turns apart, and texts may therefore not hold.
TURN_CONTROLS = ("<turn ", ">\n", "</turn>")
TAGGED_TURN = re.compile(r"<turn (.*?)>\n(.*?)</turn>\n", re.DOTALL)

FORMATTED = pa.schema([("part", pa.int32()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])


def format_conversations(
    turns: DataFrame,
    template: str = TURN_TAGS,
    controls: tuple[str, ...] = TURN_CONTROLS,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    most: int = 1 << 24,
) -> DataFrame:
    """Every conversation rendered by ``template``: rows ``(conversation, part, text, loss)``.

    ``loss`` lists the places in ``text``, in characters, that the template marks as generated.
    Turns go by ``turn``, then role and text; null roles and texts count as empty, and rows without
    a conversation form one. A conversation is one row, with ``part`` 0, unless it has over
    ``most`` characters; then it goes on in parts 1, 2 and so on, which begin between two pieces
    of the template's output. If the template only loops over ``turns`` once, a task holds
    one turn and one part at a time, however long the conversation. Parts leave a task in order.
    """
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    kind = rows.schema["id"].dataType.simpleString()

    def rendered(batches):
        made = Template(template, controls)
        ids = {}

        def every() -> Iterator[tuple]:
            for b in batches:
                ids["type"] = b.column("id").type
                for one, r, t in zip(*(b.column(c).to_pylist() for c in ("id", "role", "text"))):
                    yield one, {"role": r, "text": t}

        out, held = [], 0
        for one, own in groupby(every(), key=lambda row: row[0]):
            part, parts, size, loss = 0, [], 0, []
            for piece, marked in made.render(t for _, t in own):
                if size and size + len(piece) > most:
                    out.append((one, part, "".join(parts), loss))
                    yield packed(out, ids["type"])
                    out, held, part, parts, size, loss = [], 0, part + 1, [], 0, []
                if marked:
                    loss.append({"start": size, "length": len(piece)})
                parts.append(piece)
                size += len(piece)
            out.append((one, part, "".join(parts), loss))
            held += size
            if held > 1 << 22:
                yield packed(out, ids["type"])
                out, held = [], 0
        if out:
            yield packed(out, ids["type"])

    def packed(out: list[tuple], type_: pa.DataType) -> pa.RecordBatch:
        return batch(pa.schema([("id", type_), *FORMATTED]), *zip(*out))

    by_turn = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
    done = arrow_map(by_turn, rendered, f"id {kind}, part int, text string, loss array<struct<start: long, length: long>>")
    return done.withColumnRenamed("id", conversation)


def tagged_turns(parts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in the output of ``TURN_TAGS``, given in consecutive parts."""
    left = ""
    for part in parts:
        left, at = left + part, 0
        for found in TAGGED_TURN.finditer(left):
            yield unescape(found[1]), unescape(found[2])
            at = found.end()
        left = left[at:]
    if left:
        raise ValueError(f"not a turn: {left[:100]!r}")
