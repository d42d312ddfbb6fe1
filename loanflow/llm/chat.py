"""Format conversations for training and parse them back, using only Spark expressions.

With the default template, two user turns and an assistant reply become ::

    <s><|im_start|>user<|im_sep|>Hi<|im_next|>Anyone?<|im_end|><|im_start|>assistant<|im_sep|>Yes
    <|im_end|></s>

on one line. A control string inside a text is escaped by inserting a backslash after its first
character, even if it already has backslashes there. This prevents turn injection, is always
reversible, and leaves all other text unchanged.
"""

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    expr,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from loanflow.frames import materialize
from loanflow.operators.combine import lookup_join
from loanflow.operators.ranking import with_group_rank

_TURN_SORT_COLS = ["unnumbered", "turn", "role", "text"]
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"

# A fixed-width encoding and its number of bytes per code point.
_WIDE, _WIDE_BYTES = "UTF-32", 4


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit a conversation, its messages, and the turns within a message.

    ``reserved`` strings are special to other templates or to the tokenizer, and are also escaped.
    Text from ``trained_roles`` is included in the loss.
    """

    begin: str = "<s>"
    end: str = "</s>"
    message_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    next_turn: str = "<|im_next|>"
    message_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # These checks stop a control string from forming across a text/marker boundary.
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        for control in controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} needs a first character that is inside no marker"
                )
            if sum(other.startswith(control) for other in controls) > 1:
                raise ValueError(
                    f"{control!r} is the beginning of another control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must not appear unescaped in a role or text."""
        markers = self.message_start, self.role_end, self.next_turn, self.message_end
        return self.begin, self.end, *markers, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return regexp_replace(text, self._opener(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return regexp_replace(text, self._opener(r"\\++") + r"\\", "$1")

    def _opener(self, backslashes: str) -> str:
        """Build a regex that captures the first character of a control string.

        It matches only when followed by the ``backslashes`` pattern and the rest of that string.
        """
        patterns = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in self.controls
        )
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        return f"(?=[{first_chars}])({'|'.join(patterns)})"


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1024
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Consecutive turns with the same role are merged into one message. The result has ``conv_id``,
    ``part``, ``n_parts``, the formatted ``text``, and ``loss_spans``: the zero-based, end-exclusive
    code point offsets of each trained turn's text. Conversations longer than ``max_turns`` rows are
    split into consecutive parts to bound how many turns a task collects. Concatenating the parts in
    order reproduces the full conversation exactly. ``open_role`` is the role of the message left
    open by the previous part, or null for the first part.

    Rows with a null turn number sort last, and ties are broken by role, then text. Duplicate rows
    are kept. A null role or text is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored.
    """
    normalized_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")),
    )
    grouped = _assign_parts(normalized_df, max_turns).groupBy(
        "conv_id", "part", "n_parts"
    )
    is_carryover = col("carried")
    parts_df = grouped.agg(
        sort_array(collect_list(when(~is_carryover, struct(*_TURN_SORT_COLS)))).alias(
            "turns"
        ),
        F.max(when(is_carryover, col("role"))).alias("open_role"),
    )
    is_last = col("part") == col("n_parts") - 1
    segments = _build_segments(
        _merge_consecutive_turns(col("turns")), col("open_role"), is_last, template
    )
    return parts_df.withColumn("segments", segments).select(
        "conv_id",
        "part",
        "n_parts",
        array_join("segments.text", "").alias("text"),
        _loss_mask_spans(col("segments")).alias("loss_spans"),
        "open_role",
    )


def parse_turns(
    text: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse formatted text into its original turns, as an array of ``role``/``text`` structs.

    Turns that continue a message from the previous part are assigned ``open_role``.
    """

    def parse_message(message: Column, index: Column) -> Column:
        parsed_role = template.unescape(substring_index(message, template.role_end, 1))
        role = when(index > 0, parsed_role).otherwise(open_role)
        role_and_body = substring_index(message, template.message_end, 1)
        body = substring_index(role_and_body, template.role_end, -1)
        return transform(
            split(body, re.escape(template.next_turn)),
            lambda turn: struct(
                role.alias("role"), template.unescape(turn).alias("text")
            ),
        )

    turns = flatten(
        transform(split(text, re.escape(template.message_start)), parse_message)
    )
    # Every turn follows a marker, so drop the text before the first marker.
    return F.filter(turns, lambda _, index: index > 0)


def extract_loss_texts(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss span as an ordered array.

    UTF-8 would require a scan from the start of the text for every span, so spans are sliced from
    one fixed-width copy. Each slice is prefixed with a byte order mark (BOM), since the decoder
    would otherwise strip a leading BOM that belongs to the text.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substr(
            encoded, _WIDE_BYTES * span.start + 1, _WIDE_BYTES * (span.end - span.start)
        )
        return template.unescape(
            decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), _WIDE)
        )

    encoded_once = array(encode(text, _WIDE))
    return transform(
        encoded_once,
        lambda encoded: transform(spans, lambda s: extract_span(encoded, s)),
    )[0]


def _assign_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Assign each row a part number. Only multi-part conversations need a distributed ranking.

    The row before each split is also copied into the next part, which needs its role. The copy is
    flagged as ``carried``.
    """
    # Wrap the id in a struct to make the join key null-safe.
    df = df.withColumn("key", struct("conv_id"))
    single_part_cols = {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    single_part_cols["carried"] = lit(False)
    part_counts_df = df.groupBy("key").agg(
        ceil(count("*") / max_turns).alias("n_parts")
    )
    long_convs_df = materialize(part_counts_df.filter("n_parts > 1"))
    if long_convs_df.isEmpty():
        return df.withColumns(single_part_cols)
    long_conv_turns_df = materialize(lookup_join(df, long_convs_df, ["key"], "inner"))
    ranked_df = with_group_rank(
        long_conv_turns_df, _TURN_SORT_COLS, ["conv_id"], "place"
    )
    carryover_flags = expr(
        f"explode(if(place % {max_turns} = 0, array(false, true), array(false)))"
    )
    split_df = (
        ranked_df.withColumn("carried", carryover_flags)
        .withColumn("part", expr(f"(place - 1) div {max_turns} + int(carried)"))
        .filter("part < n_parts")
        .drop("place")
    )
    return (
        lookup_join(df, long_convs_df, ["key"], "left_anti")
        .withColumns(single_part_cols)
        .unionByName(split_df)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a role and the texts of its consecutive turns."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        merged_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        return when(
            last_message["role"] == turn["role"],
            array_append(F.slice(messages, 1, size(messages) - 1), merged_message),
        ).otherwise(array_append(messages, new_message))

    return aggregate(turns, array().cast(_MESSAGES_TYPE), merge_turn)


def _build_segments(
    messages: Column, open_role: Column, is_last: Column, template: ChatTemplate
) -> Column:
    """Render a part as an array of segments, each with its ``text`` and a ``trained`` flag.

    A message's end marker is emitted with the following segment, which may be in the next part.
    """

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_message(message: Column, message_index: Column) -> Column:
        role = message["role"]
        header = concat(
            lit(template.message_start), template.escape(role), lit(template.role_end)
        )
        prefix = (
            when(
                (message_index == 0) & open_role.isNull(),
                concat(lit(template.begin), header),
            )
            .when((message_index == 0) & (open_role == role), template.next_turn)
            .otherwise(concat(lit(template.message_end), header))
        )
        turn_segments = transform(
            message["texts"],
            lambda text, turn_index: array(
                make_segment(
                    when(turn_index == 0, prefix).otherwise(template.next_turn)
                ),
                make_segment(template.escape(text), role.isin(*template.trained_roles)),
            ),
        )
        return flatten(turn_segments)

    suffix = when(is_last, template.message_end + template.end).otherwise("")
    return array_append(
        flatten(transform(messages, render_message)), make_segment(suffix)
    )


def _loss_mask_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["end"] + length(segment["text"])
        span = struct(acc["end"].alias("start"), end.alias("end"))
        spans = when(segment["trained"], array_append(acc["spans"], span))
        return struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial_value = struct(
        lit(0).alias("end"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(segments, initial_value, accumulate_spans)["spans"]
