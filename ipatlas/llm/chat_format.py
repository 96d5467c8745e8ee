"""Format conversations as training text with a loss mask, and parse that text back, using only Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipatlas.llm.conversations import (
    CHUNK_ROWS,
    Conversations,
    collect_turns,
    collect_short_conversations,
)
from ipatlas.llm.corpus import let

_MESSAGES_TYPE = "ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, length: INT>>"


def _default_role_delimiters() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    A text starts with ``begin``. A message stands between the two ``marks`` of its role. Any other role is spelled out
    between the first two ``named_marks``, and the third ends its message. ``separator`` stands between the turns that
    were merged into one message. The loss covers what ``learned_role`` says. With ``learn_closing`` it also covers the
    mark that ends such a message, so that a model learns to stop, but not after an empty turn such as a repair inserts.

    No control string may begin another, or hold a backslash or, further in, a character that one starts with. None
    can then arise where a text meets a mark.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_role_delimiters
    )
    named_marks: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    separator: str = "[MORE]"
    learned_role: str = "assistant"
    learn_closing: bool = False

    def __post_init__(self):
        reserved = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and a first one that is only that"
            )
        if any(
            token.startswith(prefix) for token, prefix in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin another")

    @property
    def closings(self) -> list[str]:
        """The distinct closing delimiters. Several roles may share one."""
        return sorted(
            {self.named_marks[2], *(closing for _, closing in self.marks.values())}
        )

    @property
    def controls(self) -> list[str]:
        openings = (opening for opening, _ in self.marks.values())
        return [
            self.begin,
            self.separator,
            *self.named_marks[:2],
            *openings,
            *self.closings,
        ]

    def escape(self, text: Column) -> Column:
        """Double every backslash, and put one after the first character of every control string."""
        start_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        first_chars = re.escape(
            "".join(sorted({"\\", *(token[0] for token in self.controls)}))
        )
        return F.regexp_replace(
            text, f"(?=[{first_chars}])(?:{'|'.join(start_patterns)}|\\\\)", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        fallback = F.concat(
            F.lit(self.named_marks[0]), self.escape(role), F.lit(self.named_marks[1])
        )
        return F.coalesce(
            *(
                F.when(role == name, opening)
                for name, (opening, _) in self.marks.items()
            ),
            fallback,
        )

    def closing(self, role: Column) -> Column:
        role_closings = (
            F.when(role == name, closing) for name, (_, closing) in self.marks.items()
        )
        return F.coalesce(*role_closings, F.lit(self.named_marks[2]))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    piece_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Build one training example per ``conv_id`` and ``piece``, with ``formatted``, ``n_messages`` and ``loss_spans``.

    Consecutive turns with the same role are merged into one message. Control tokens in texts and roles are escaped,
    so :func:`read_turns` recovers every turn exactly. The loss mask has one span (0-based ``start`` and ``length``, in
    code points) per turn of ``learned_role``, including empty turns, and excludes control tokens by default.

    Conversations of up to ``piece_rows`` rows are flagged ``is_whole``. Longer ones are split into chunks of that size,
    which are formatted in parallel as separate examples. A turn's text is never split and may be of any length, as long
    as its example fits in a Spark string. See ``conversations`` for how nulls, ties, duplicates and extra columns are
    handled. Empty input produces empty output.
    """
    conversations = Conversations.cut(turns, piece_rows)
    chunks_df = collect_short_conversations(conversations).withColumn(
        "is_whole", F.lit(True)
    )
    if conversations.long is not None:
        long_chunks_df = collect_turns(conversations.long, ["conv_id", "piece"])
        chunks_df = chunks_df.unionByName(
            long_chunks_df.withColumn("is_whole", F.lit(False))
        )
    merged_df = chunks_df.withColumn(
        "messages", _merge_consecutive_roles(F.col("rows"))
    )
    rendered_df = merged_df.withColumn(
        "parts",
        F.flatten(
            F.transform(
                "messages", lambda message: _render_message_parts(message, template)
            )
        ),
    )
    texts = F.transform(
        "parts", lambda part: F.concat(part["before"], part["text"], part["after"])
    )
    return rendered_df.select(
        "conv_id",
        "piece",
        "is_whole",
        F.concat(F.lit(template.begin), F.array_join(texts, "")).alias("formatted"),
        F.size("messages").alias("n_messages"),
        _loss_spans(F.col("parts"), template).alias("loss_spans"),
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original array of (role, text) turns."""

    def parse_message(message: Column) -> Column:
        role_prefix, role_suffix, _ = template.named_marks
        escaped_role = F.substring_index(message, role_suffix, 1).substr(
            F.lit(len(role_prefix) + 1), F.length(message)
        )
        known_roles = (
            F.when(message.startswith(opening), role)
            for role, (opening, _) in template.marks.items()
        )
        role = F.coalesce(*known_roles, template.unescape(escaped_role))
        openings = (opening for opening, _ in template.marks.values())
        texts = F.filter(
            F.split(
                message,
                _build_control_regex([template.separator, role_suffix, *openings]),
            ),
            lambda _, index: index > 0,
        )
        return let(
            role,
            lambda name: F.transform(
                texts, lambda text: _turn_struct(name, template.unescape(text))
            ),
        )

    body = formatted.substr(F.lit(len(template.begin) + 1), F.length(formatted))
    messages = F.filter(
        F.split(body, _build_control_regex(template.closings)),
        lambda message: message != "",
    )
    return F.flatten(F.transform(messages, parse_message))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    span_texts = F.transform(
        loss_spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
    )
    return ChatTemplate.unescape(F.array_join(span_texts, ""))


def _merge_consecutive_roles(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        updated_last = last.withField(
            "texts", F.array_append(last["texts"], turn["text"])
        )
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), updated_last
        )
        return F.when(last["role"] == turn["role"], merged).otherwise(
            F.array_append(messages, new_message)
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _render_message_parts(message: Column, template: ChatTemplate) -> Column:
    """For each turn of a message, its escaped text and the control strings before and after it."""
    role, texts = message["role"], message["texts"]
    return F.transform(
        texts,
        lambda text, index: F.struct(
            F.when(index == 0, template.opening(role))
            .otherwise(template.separator)
            .alias("before"),
            template.escape(text).alias("text"),
            F.when(index == F.size(texts) - 1, template.closing(role))
            .otherwise("")
            .alias("after"),
            (role == template.learned_role).alias("is_learned"),
        ),
    )


def _loss_spans(parts: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        start = acc["end"] + F.length(part["before"])
        length = F.length(part["text"])
        length_with_closing = length + F.length(part["after"])
        span_length = (
            F.when(length > 0, length_with_closing).otherwise(0)
            if template.learn_closing
            else length
        )
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), span_length.alias("length"))
        )
        spans = F.when(part["is_learned"], with_span).otherwise(acc["spans"])
        return F.struct(
            (start + length_with_closing).alias("end"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(len(template.begin)).alias("end"),
        F.array().cast(_SPANS_TYPE).alias("spans"),
    )
    return F.aggregate(parts, initial, accumulate_spans, lambda acc: acc["spans"])


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _build_control_regex(tokens: Iterable[str]) -> str:
    return "|".join(map(re.escape, tokens))
