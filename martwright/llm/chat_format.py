"""Render conversations as training text with a loss mask, escaping control strings to prevent turn injection."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright import scratch
from martwright.llm.numbering import with_row_index
from martwright.llm.template_compiler import compile_template
from martwright.operators.joins import skew_join

_RENDERED_FIELDS = "text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_COLUMNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ChatFormat:
    """A template (see ``template_syntax``) over ``messages`` with ``role`` and ``content``, and its control strings.

    In roles and contents, the ``escape`` character is inserted after the first character of each control string, and
    literal escape characters are doubled. ``turn_pattern`` parses one rendered turn: its last matched group captures
    the content and is named after the role, unless a ``role`` group captures the role.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control
            for control in self.control_strings
        ):
            raise ValueError(
                "The escape is one character; a control string has at least two, and not that one."
            )

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return re.compile("|".join([re.escape(self.escape), *patterns]))

    def escaped(self, text: str) -> str:
        return self._needs_escape.sub(lambda match: match[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse rendered text into one (role, content) pair per turn."""
        parsed_turns = []
        for match in re.finditer(self.turn_pattern, formatted, re.DOTALL):
            role = match.groupdict().get("role")
            content = self.unescaped(match[match.lastgroup])
            parsed_turns.append(
                (match.lastgroup if role is None else self.unescaped(role), content)
            )
        return parsed_turns


INSTRUCTION_BRACKETS = ChatFormat(
    template="""
        {{- begin }}
        {%- for message in messages %}
            {%- if message.role == 'user' %}[INST] {{ message.content }} [/INST]
            {%- elif message.role == 'system' %}{{ '<<SYS>>\\n' ~ message.content ~ '\\n<</SYS>>' }}
            {%- elif message.role == 'assistant' %} {% generation %}{{ message.content }}{% endgeneration %}{{ end }}
            {%- else %}[ROLE]{{ message.role }}[/ROLE]{{ message.content ~ end }}
            {%- endif %}
        {%- endfor -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
    ),
    turn_pattern=(
        r"\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>>\n(?P<system>.*?)\n<</SYS>>| (?P<assistant>.*?)</s>"
        r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>"
    ),
    constants={"begin": "<s>", "end": "</s>"},
)

ROLE_HEADERS = ChatFormat(
    template="""
        {%- for message in messages %}
            {{- begin ~ message.role ~ '\\n' }}
            {%- if message.role == 'assistant' %}{% generation %}{{ message.content ~ end }}{% endgeneration %}
            {%- else %}{{ message.content ~ end }}
            {%- endif %}{{ '\\n' }}
        {%- endfor %}
        {%- if add_generation_prompt %}{{ begin ~ 'assistant\\n' }}{% endif -%}
    """,
    control_strings=("<|im_start|>", "<|im_end|>"),
    turn_pattern=r"<\|im_start\|>(?P<role>[^\n]*)\n(?P<content>.*?)<\|im_end\|>",
    constants={
        "begin": "<|im_start|>",
        "end": "<|im_end|>",
        "add_generation_prompt": False,
    },
)


def _collect_messages(turns: DataFrame, *group_columns: str) -> DataFrame:
    return turns.groupBy("key", *group_columns).agg(
        F.sort_array(F.collect_list("message")).alias("messages")
    )


def _collect_as_single_part(turns: DataFrame) -> DataFrame:
    single_part_exprs = (
        "0 AS part",
        "1L AS parts",
        "0L AS before",
        "bigint(size(messages)) AS total",
    )
    return _collect_messages(turns).selectExpr("*", *single_part_exprs)


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations by row index, so gaps or duplicates in turn numbers do not affect part sizes."""
    indexed = with_row_index(turns, ["key", "message"], "place")
    row_ranges = scratch.save(
        indexed.groupBy("key").agg(
            F.min("place").alias("first"), F.count("*").alias("total")
        )
    )
    with_part = skew_join(indexed, row_ranges, "key").withColumn(
        "part", F.expr(f"int((place - first) DIV {turns_per_part})")
    )
    return _collect_messages(with_part, "part", "total").withColumns(
        {
            "parts": F.ceil(F.col("total") / turns_per_part),
            "before": F.col("part").cast("long") * turns_per_part,
        }
    )


def _build_conversation_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each part's ``messages``, its message offset (``before``) and the conversation length (``total``)."""
    role, content = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")) for name in ("role", "text")
    )
    message = F.struct(
        F.isnull("turn").alias("is_last"),
        "turn",
        role.alias("role"),
        content.alias("content"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.select(F.struct("conv_id").alias("key"), message.alias("message"))
    oversized_keys = scratch.save(
        keyed.groupBy("key")
        .count()
        .where(F.col("count") > turns_per_part)
        .select("key")
    )
    if oversized_keys.isEmpty():
        return _collect_as_single_part(keyed)
    single_part_turns, multipart_turns = (
        skew_join(keyed, oversized_keys, "key", how)
        for how in ("left_anti", "left_semi")
    )
    return _collect_as_single_part(single_part_turns).unionByName(
        _split_into_parts(multipart_turns, turns_per_part)
    )


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_BRACKETS,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render conversations as rows of ``conv_id``, ``part``, ``parts``, ``text`` and ``loss_spans``.

    Each span's ``start`` and ``end`` are code point offsets into ``text``. A conversation produces one row unless it
    exceeds ``turns_per_part`` turns, in which case it is split into parts of that size so that no task holds all of
    it. Concatenating the texts in ``part`` order gives the full conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text is
    treated as empty. Null turns sort last, ties are broken by role and then text, and duplicate rows are kept. Rows
    with a null id form one conversation. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    if turns_per_part < 1:
        raise ValueError("A part holds at least one turn.")
    render = compile_template(chat_format.template, chat_format.constants)

    def render_parts(
        roles: pa.Array, contents: pa.Array, offsets: pa.Array, totals: pa.Array
    ) -> pa.Array:
        texts, masks = [], []
        parts = zip(
            *(column.to_pylist() for column in (roles, contents, offsets, totals))
        )
        for part_roles, part_contents, *offset_and_total in parts:
            escaped_messages = zip(
                map(chat_format.escaped, part_roles),
                map(chat_format.escaped, part_contents),
            )
            text, spans = render(
                [
                    {"role": role, "content": content}
                    for role, content in escaped_messages
                ],
                *offset_and_total,
            )
            texts.append(text)
            masks.append(spans)
        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        columns = [pa.array(texts, pa.string()), pa.array(masks, pa.list_(span_type))]
        return pa.StructArray.from_arrays(columns, ["text", "loss_spans"])

    rendered = F.arrow_udf(render_parts, _RENDERED_FIELDS)(
        "messages.role", "messages.content", "before", "total"
    )
    return (
        _build_conversation_parts(turns, turns_per_part)
        .select("key.conv_id", "part", "parts", rendered.alias("rendered"))
        .select("conv_id", "part", "parts", "rendered.*")
    )


def _digest_conversation(parts: Iterable[dict], chat_format: ChatFormat) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in chat_format.turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            loss_text = chat_format.unescaped(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(
    batches: Iterable[pa.RecordBatch], chat_format: ChatFormat
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (part for batch in batches for part in batch.to_pylist()),
        lambda part: part["conv_id"],
    )
    digests = (
        (conv_id, *_digest_conversation(parts, chat_format))
        for conv_id, parts in conversations
    )
    while rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        conv_ids, *columns = zip(*rows)
        names = [column.split()[0] for column in _DIGEST_COLUMNS.split(",")]
        yield pa.record_batch(
            [pa.array(conv_ids, pa.int64()), *map(pa.array, columns)], names
        )


def compute_round_trip_digests(
    formatted: DataFrame, chat_format: ChatFormat = INSTRUCTION_BRACKETS
) -> DataFrame:
    """Parse the rendered texts and compute digests to validate against the source before training.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (over role, newline, content, newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and ``formatted_chars``. Hashing is
    sequential, so multipart conversations stream through one task; single-part ones are hashed without a shuffle.
    """
    formatted = formatted.select(
        F.col("conv_id").cast("long"), "part", "parts", "text", "loss_spans"
    )
    multipart = (
        formatted.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    compute_digests = partial(_digest_batches, chat_format=chat_format)
    single_part = formatted.where("parts = 1")
    return single_part.mapInArrow(compute_digests, _DIGEST_COLUMNS).union(
        multipart.mapInArrow(compute_digests, _DIGEST_COLUMNS)
    )
