"""Render conversations as training text with a loss mask, using a compiled chat template."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    floor,
    length,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.columns import text_or_empty
from tillroll.llm.template_compiler import ListSlice, Template
from tillroll.llm.template_syntax import TemplateError
from tillroll.llm.words import limit_arrow_batch_size
from tillroll.operators.lookup import Lookup
from tillroll.operators.ordering import with_running_totals

PART_CHARS = 1 << 20
# Fixed overhead added to each turn's role and text length, to bound the empty turns per part.
TURN_CHARS = 64
ROWS_PER_BATCH = 256

RENDERED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": "int64", "end": "int64"})),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over ``messages`` with ``role`` and ``content``, plus its control strings.

    ``controls`` are escaped in every role and text to prevent turn injection. Each needs at least
    two characters and no backslash. ``constants`` are additional template variables.
    """

    template: str
    controls: Sequence[str]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double all backslashes and insert one after each control string's first character."""
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            # Repeat because occurrences can overlap, e.g. "aa" in "aaa".
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCT_FORMAT = ChatFormat(
    """{{ begin }}
    {%- for message in messages %}
      {%- if message.role == 'user' %}[INST] {{ message.content }} [/INST]
      {%- elif message.role == 'assistant' -%}
        {{ answer }}{% generation %}{{ message.content }}{% endgeneration %}{{ end }}
      {%- else %}[ROLE]{{ message.role }}[/ROLE] {{ message.content }}{{ end }}
      {%- endif %}
    {%- endfor %}
    {%- if add_generation_prompt %}{{ answer }}{% endif %}""",
    ["<s>", "</s>", "[INST]", "[/INST]", "[ANSWER]", "[ROLE]", "[/ROLE]"],
    {"begin": "<s>", "end": "</s>", "answer": "[ANSWER] "},
)
INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST] (?P<user>.*?) \[/INST]"
    r"|\[ANSWER] (?P<assistant>.*?)</s>"
    r"|\[ROLE](?P<role>.*?)\[/ROLE] (?P<other>.*?)</s>",
    re.DOTALL,
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT_FORMAT,
    add_generation_prompt: bool = False,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render each conversation to ``text`` and ``loss_spans``, given as code point offsets.

    Conversations longer than ``part_chars`` are split at turn boundaries into parts that are
    rendered by separate tasks and have ``whole`` set to false. Concatenate the parts in
    ``first_turn`` order to get the full text. Splitting requires a template that uses ``messages``
    only in a single top-level loop, and raises ``TemplateError`` otherwise.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicates are all rendered.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    constants = {
        **chat_format.constants,
        "add_generation_prompt": add_generation_prompt,
    }
    template = Template(chat_format.template, constants)
    role = text_or_empty("role")
    text = text_or_empty()
    messages_df = limit_arrow_batch_size(turns).select(
        "conv_id",
        struct(col("turn").isNull().alias("unnumbered"), "turn", role, text).alias(
            "message"
        ),
        (length(role).cast("long") + length(text) + TURN_CHARS).alias("chars"),
    )
    sizes = messages_df.groupBy("conv_id").agg(F.sum("chars").alias("size"))
    oversized = Lookup(sizes.filter(col("size") > part_chars), ["conv_id"])
    if not oversized.row_count:
        parts = _group_whole_conversations(messages_df)
    elif template.renders_in_stretches("messages"):
        joined = oversized.attach(messages_df, "left")
        parts = _group_whole_conversations(
            joined.filter(col("size").isNull())
        ).unionByName(
            _split_conversations(joined.filter(col("size").isNotNull()), part_chars)
        )
    else:
        raise TemplateError(
            f"this template can't render a conversation of over {part_chars} chars"
        )

    def render_part(part: dict) -> dict:
        messages = [
            {
                "role": chat_format.escape(turn["role"]),
                "content": chat_format.escape(turn["text"]),
            }
            for turn in part["messages"]
        ]
        result = template.render(
            messages=ListSlice(messages, part["first_turn"], part["all_turns"])
        )
        return {"text": result.text, "loss_spans": result.generations}

    def render(batch: pa.Array) -> pa.Array:
        return _to_struct_array(
            (render_part(part.as_py()) for part in batch), RENDERED_SCHEMA
        )

    part = struct("messages", "first_turn", "all_turns")
    output = arrow_udf(render, from_arrow_schema(RENDERED_SCHEMA))(part).alias("output")
    is_whole = (size("messages") == col("all_turns")).alias("whole")
    rendered = parts.select("conv_id", "first_turn", is_whole, output)
    return rendered.select("conv_id", "first_turn", "whole", "output.*")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse (role, text) pairs from a conversation or part rendered with ``INSTRUCT_FORMAT``."""
    turns = []
    for turn in INSTRUCT_TURN_PATTERN.finditer(text):
        role = (
            INSTRUCT_FORMAT.unescape(turn["role"])
            if turn.lastgroup == "other"
            else turn.lastgroup
        )
        turns.append((role, INSTRUCT_FORMAT.unescape(turn[turn.lastgroup])))
    return turns


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse and hash ``INSTRUCT_FORMAT`` output to detect lost, injected or wrongly masked text.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text in the loss spans. Whole conversations are hashed before the shuffle.
    SHA-256 is sequential, so the parts of a split conversation stream through one task in order.
    """

    def digest_whole(parts: pa.Array) -> pa.Array:
        return _to_struct_array(
            (_digest_conversation([part.as_py()]) for part in parts), DIGEST_SCHEMA
        )

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        conversations = groupby(parts, itemgetter("conv_id", "digests"))
        return _to_record_batches(
            (
                digests or _digest_conversation(group)
                for (_, digests), group in conversations
            ),
            DIGEST_SCHEMA,
        )

    def select_output_if(condition: Column) -> list[Column]:
        return [
            when(condition, col(name)).alias(name) for name in RENDERED_SCHEMA.names
        ]

    is_whole = col("whole")
    digest_udf = arrow_udf(digest_whole, from_arrow_schema(DIGEST_SCHEMA))
    precomputed = when(
        is_whole, digest_udf(struct("conv_id", *select_output_if(is_whole)))
    ).alias("digests")
    return (
        formatted.select(
            "conv_id", "first_turn", precomputed, *select_output_if(~is_whole)
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(finalize_digests, from_arrow_schema(DIGEST_SCHEMA))
    )


def _group_whole_conversations(df: DataFrame) -> DataFrame:
    return df.groupBy("conv_id").agg(
        lit(0).cast("long").alias("first_turn"),
        count("*").alias("all_turns"),
        sort_array(collect_list("message")).alias("messages"),
    )


def _split_conversations(df: DataFrame, part_chars: int) -> DataFrame:
    """Number turns across partitions and bucket them into parts by starting character offset."""
    # Duplicates can go in any order, so break ties by partition ID to spread them across tasks.
    counted = df.withColumns({"turns": lit(1), "origin": spark_partition_id()})
    totals = with_running_totals(
        counted, ["turns", "chars"], ["message", "origin"], ["conv_id"]
    )
    part = floor((col("running_chars") - col("chars")) / part_chars).alias("part")
    parts = totals.groupBy("conv_id", part).agg(
        (F.min("running_turns") - 1).alias("first_turn"),
        F.max("total_turns").alias("all_turns"),
        sort_array(collect_list("message")).alias("messages"),
    )
    return parts.drop("part")


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        conv_id = part["conv_id"]
        formatted = part["text"] or ""
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"] or ():
            loss_text = INSTRUCT_FORMAT.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGEST_SCHEMA.names, values))


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _to_struct_array(rows: Iterator[dict], schema: pa.Schema) -> pa.Array:
    return pa.concat_arrays(
        [batch.to_struct_array() for batch in _to_record_batches(rows, schema)]
    )
