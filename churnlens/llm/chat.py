"""Formats conversations with typed content parts for training.

A message is a list of parts: text, image, audio or document. A visitor turns the parts into one
string in which every attachment is a placeholder in its place, records the attachment it stands for,
and counts the tokens that the placeholder expands to in the model. Each turn becomes

    <|im_start|>role
    content<|im_end|>

Texts may themselves contain such marks. Inside a text every ``<|`` is written ``<\\|``, and a text
that already holds backslashes there gets one more, so that the original can be read back exactly.

The output has one row per turn. The rows of a conversation, in the order of ``turn``, are its
formatted text, so a conversation of any length is never gathered in one place.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.bpe import encoder

START, END = "<|im_start|>", "<|im_end|>"
ROLE_NEWLINE = "<|nl|>"
TRAINED_ROLE = "assistant"
IMAGE_PATCH = 28          # pixels along a side of what becomes one token
AUDIO_TOKENS = 25         # a second
PAGE_TOKENS = 1024        # a page of a document

PART = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("uri", T.StringType()), T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("seconds", T.DoubleType()),
    T.StructField("pages", T.IntegerType())])
ATTACHMENT = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("uri", T.StringType()),
    T.StructField("offset", T.LongType()), T.StructField("n_tokens", T.LongType())])


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one message; ``content`` is the result, a placeholder per attachment.

    ``n_tokens`` counts what the attachments expand to; ``texts`` are left to be counted together.
    """

    def __init__(self) -> None:
        self.content = ""
        self.texts: list[str] = []
        self.text = ""                # not yet in ``content``: neighbouring texts are escaped as one
        self.n_tokens = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        visit = {"text": self.visit_text, "image": self.visit_image, "audio": self.visit_audio,
                 "document": self.visit_document}.get(part["type"])
        if visit is None:
            raise ValueError(f"unknown part type {part['type']!r}")
        visit(part)

    def visit_text(self, part: dict) -> None:
        self.text += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        self.attach(part, math.ceil((part["width"] or 1) / IMAGE_PATCH)
                    * math.ceil((part["height"] or 1) / IMAGE_PATCH))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 1) * PAGE_TOKENS)

    def finish_text(self) -> None:
        self.content += escape(self.text)
        self.texts.append(self.text)
        self.text = ""

    def attach(self, part: dict, n_tokens: int) -> None:
        self.finish_text()
        self.attachments.append({"type": part["type"], "uri": part["uri"],
                                 "offset": len(self.content), "n_tokens": n_tokens})
        self.content += f"<|{part['type']}|>"
        self.n_tokens += n_tokens


def text_messages(conversations: DataFrame) -> DataFrame:
    """Messages for ``format_messages`` from a table with one plain ``text`` per turn."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"),
                    *[F.lit(None).cast(f.dataType).alias(f.name) for f in PART.fields[2:]])
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_messages(messages: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format messages (conv_id, turn, role, parts); one output row per message.

    ``formatted`` is the turn's text. The loss mask covers ``loss_length`` characters of it from
    ``loss_start``: the content of the assistant's turns, nothing of others. ``attachments`` lists
    type, uri, offset in ``formatted`` and expanded tokens, and ``n_tokens`` counts the content's
    tokens. A NULL text, role or list of parts counts as empty; an unknown part type is an error.
    Repeated rows and NULL keys stay; other columns are not used.
    """
    fields = {f.name: f.dataType for f in messages.schema.fields}
    schema = T.StructType([
        T.StructField("conv_id", fields["conv_id"]), T.StructField("turn", fields["turn"]),
        T.StructField("formatted", T.StringType()), T.StructField("loss_start", T.LongType()),
        T.StructField("loss_length", T.LongType()),
        T.StructField("attachments", T.ArrayType(ATTACHMENT)), T.StructField("n_tokens", T.LongType())])
    attachment = pa.struct([("type", pa.string()), ("uri", pa.string()), ("offset", pa.int64()),
                            ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        for batch in batches:
            texts, starts, lengths, attached, visitors = [], [], [], [], []
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                visitor = PartVisitor()
                for part in parts or []:
                    visitor.visit(part)
                visitor.finish_text()
                head = f"{START}{escape(role or '').replace(chr(10), ROLE_NEWLINE)}\n"
                texts.append(f"{head}{visitor.content}{END}\n")
                starts.append(len(head))
                lengths.append(len(visitor.content) if role == TRAINED_ROLE else 0)
                attached.append([a | {"offset": a["offset"] + len(head)} for a in visitor.attachments])
                visitors.append(visitor)
            counts = map(len, tokens.encode(text for v in visitors for text in v.texts))
            totals = [v.n_tokens + sum(islice(counts, len(v.texts))) for v in visitors]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(attached, pa.list_(attachment)), pa.array(totals, pa.int64())], schema.names)

    return messages.select("conv_id", "turn", "role", "parts").mapInArrow(write, schema)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were before formatting."""
    role, _, content = formatted.removeprefix(START).partition("\n")
    return (unescape(role.replace(ROLE_NEWLINE, "\n")),
            unescape(content.removesuffix(f"{END}\n")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and condense each conversation to checksums.

    Columns: conv_id, n_turns, turns_sha256 (over role, newline, text, newline of each turn),
    loss_chars and loss_sha256 (all text under the loss mask), formatted_chars. Rows are hashed while
    they stream by in the order of turns, ties in the order of their text, so that even a very long
    conversation needs no memory. An empty table gives no rows.
    """
    schema = T.StructType([
        T.StructField("conv_id", formatted.schema["conv_id"].dataType),
        T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind, state = None, None, None

        def row():
            n_turns, turns, chars, loss, size = state
            return pa.RecordBatch.from_arrays(
                [pa.array([current], kind), pa.array([n_turns], pa.int64()), pa.array([turns.hexdigest()]),
                 pa.array([chars], pa.int64()), pa.array([loss.hexdigest()]), pa.array([size], pa.int64())],
                schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv_id, _, text, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        yield row()
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                masked = unescape(text[start:start + length])
                state[0] += 1
                state[1].update(f"{role}\n{content}\n".encode())
                state[2] += len(masked)
                state[3].update(masked.encode())
                state[4] += len(text)
        if state is not None:
            yield row()

    return (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_length")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(read, schema))
