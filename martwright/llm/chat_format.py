"""Conversations as training text, with the parts to learn marked, and back.

Text that users typed may hold strings that control a model, such as the end of
a turn. Inside such a string a backslash is put after its first character, and
every backslash already there gets one more, so each text can be restored.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.chat_template import Template, compile_template
from martwright.llm.frames import only

#: Strings that texts must not hold as they are: the marks of the template below and those that models commonly obey.
CONTROL_STRINGS = ("<|turn|>", "<|text|>", "<|end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

CHAT_TEMPLATE = """
{%- for message in messages -%}
<|turn|>{{ message.role | escape }}<|text|>
{%- if message.role == 'assistant' -%}
{% generation %}{{ message.text | escape }}{% endgeneration %}
{%- else -%}
{{ message.text | escape }}
{%- endif -%}
<|end|>
{%- endfor -%}
"""

#: Unless told otherwise, a conversation beyond this many characters is returned in several parts, cut between turns.
PART_CHARACTERS = 1 << 20

_PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str | None) -> str:
    """Break up control strings in a text, so that ``unescape`` can restore it."""
    return _PLAIN.sub(r"\\", text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


@lru_cache(maxsize=16)
def _compiled(template: str) -> Template:
    return compile_template(template, {"escape": escape, "trim": lambda text: (text or "").strip(), "length": lambda items: len(items or ())})


def format_conversations(
    turns: DataFrame,
    template: str = CHAT_TEMPLATE,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    variables: Mapping[str, Any] = {},
    part_characters: int | None = PART_CHARACTERS,
) -> DataFrame:
    """Render every conversation with a chat template.

    The template sees ``variables`` (such as ``bos_token``) and ``messages``,
    dictionaries with ``role`` and ``text``, also named ``content``, in the
    order of ``order_column``, NULLs first, ties by role and text. A NULL role
    or text is empty; repeated rows are repeated turns; rows with a NULL id are
    one conversation. Filters are ``escape``, ``trim`` and ``length``.

    Returns ``part``, ``formatted`` and ``loss_spans`` (characters to learn, as
    start and end in that part) per conversation. One of more than
    ``part_characters`` has several parts, next to each other in order, so that
    no task holds it whole; with None, each conversation is one row. A template
    that does more with ``messages`` than one ``for`` over it needs, and gets,
    the whole conversation at once and one row. Other columns are ignored.
    """
    rows = only(turns, [id_column, order_column, role_column, text_column], ["id", "at", "role", "text"])
    id_type = rows.schema["id"].dataType.simpleString()
    rows = rows.repartition("id").sortWithinPartitions("id", "at", "role", "text").select("id", "role", "text")
    _compiled(template)  # a template with a mistake fails here, not in the tasks
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: list[pa.DataType] = []

        def messages() -> Iterator[dict]:
            for batch in batches:
                types[:] = [batch.schema.field("id").type]
                yield from batch.to_pylist()

        held, size = [], 0
        for row in _parts(messages(), _compiled(template), variables, part_characters or math.inf):
            held.append(row)
            size += len(row[2])
            if size >= PART_CHARACTERS:
                yield _batch(held, [types[0], pa.int64(), pa.string(), kind], [id_column, "part", "formatted", "loss_spans"])
                held, size = [], 0
        if held:
            yield _batch(held, [types[0], pa.int64(), pa.string(), kind], [id_column, "part", "formatted", "loss_spans"])

    return rows.mapInArrow(
        rendered, f"`{id_column}` {id_type}, part bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
    )


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _parts(messages: Iterator[dict], render: Template, variables: Mapping[str, Any], most: float) -> Iterator[tuple]:
    """Rows ``(id, part, text, spans)``; a part may end wherever the template asks for another message."""
    once = render.reads_once("messages")
    for id_, own in itertools.groupby(messages, key=lambda message: message["id"]):
        asked = [0]

        def counted(own=own, asked=asked) -> Iterator[dict]:
            for message in own:
                asked[0] += 1
                text = message["text"] or ""
                yield {"role": message["role"] or "", "text": text, "content": text}

        part, text, spans, length, seen = 0, [], [], 0, 0
        turns = counted() if once else list(counted())
        for piece, learnt in render({**variables, "messages": turns}):
            if asked[0] != seen and length >= most:
                yield id_, part, "".join(text), spans
                part, text, spans, length = part + 1, [], [], 0
            seen = asked[0]
            if learnt and piece:
                spans.append({"start": length, "end": length + len(piece)})
            text.append(piece)
            length += len(piece)
        yield id_, part, "".join(text), spans


def read_back(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Parse conversations formatted with ``CHAT_TEMPLATE`` and digest what they say.

    ``formatted`` is what ``format_conversations`` returns, unshuffled. Returns
    per conversation: ``n_turns``, ``turns_sha256`` (of role, line feed, text,
    line feed for each turn), ``loss_chars`` and ``loss_sha256`` (of all text to learn, as it was before escaping) and
    ``formatted_chars``. Text that isn't made of whole turns is an error.
    """
    id_type = formatted.schema[id_column].dataType.simpleString()
    names = [id_column, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, types = None, [], [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            types[0] = batch.schema.field("id").type
            for row in batch.to_pylist():
                if row["part"] == 0:
                    done += [current.row()] if current else []
                    current = _Conversation(row["id"])
                current.add(row["formatted"], row["loss_spans"])
            if done:
                yield _batch(done, types, names)
                done = []
        if current:
            yield _batch([current.row()], types, names)

    rows = formatted.select(F.col(id_column).alias("id"), "part", "formatted", "loss_spans")
    return rows.mapInArrow(
        digested,
        f"`{id_column}` {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


class _Conversation:
    """Digests of a conversation, part by part."""

    def __init__(self, id_: object):
        self.id, self.turns, self.loss_chars, self.chars = id_, 0, 0, 0
        self.said, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, spans: list[dict]) -> None:
        at = 0
        for turn in _TURN.finditer(text):
            if turn.start() != at:
                break
            self.said.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
            self.turns, at = self.turns + 1, turn.end()
        if at != len(text):
            raise ValueError(f"conversation {self.id}: text outside turns at character {at}")
        for span in spans:
            learnt = unescape(text[span["start"] : span["end"]])
            self.loss_chars += len(learnt)
            self.learnt.update(learnt.encode())
        self.chars += len(text)

    def row(self) -> tuple:
        return self.id, self.turns, self.said.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars
