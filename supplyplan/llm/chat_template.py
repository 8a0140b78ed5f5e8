"""Render canonical turns as a training text with a loss mask, and parse that text back into turns."""

import operator
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    split,
    transform,
    when,
    zip_with,
)

from supplyplan.llm.chat_layouts import turn
from supplyplan.llm.frames import pack_rows, unpack_rows
from supplyplan.llm.spans import bind, cut, running, span


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``begin``, role, ``body``, text, ``end`` and a newline.

    Markers inside a role or text are escaped with a backslash after the ``<``, even if they already
    have backslashes there. This prevents marker injection, leaves other text unchanged and is reversible.
    """

    begin: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        if len(set(markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "markers must differ and be in angle brackets, with no others and no backslash inside"
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"<{self._rest_of_marker}", r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<\\{self._rest_of_marker}", "<")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted text back into its original turns."""

        def parse_turn(turn_text: Column) -> Column:
            parts = split(turn_text, rf"\Q{self.body}\E|\Q{self.end}\E")
            return bind(
                parts,
                lambda fields: turn(
                    self.unescape(fields[0]), self.unescape(get(fields, 1))
                ),
            )

        return transform(
            F.filter(split(formatted, rf"\Q{self.begin}\E"), lambda _, i: i > 0),
            parse_turn,
        )

    def read_trained(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by the loss mask."""
        return transform(cut(formatted, loss_spans), self.unescape)

    @property
    def _rest_of_marker(self) -> str:
        return (
            r"(?=\\*+(?:"
            + "|".join(rf"\Q{marker[1:]}\E" for marker in astuple(self))
            + "))"
        )


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render each row's ``turns`` as ``formatted`` text and add ``loss_spans`` as code point offsets.

    Each turn with a role in ``trained_roles`` gets one span covering its text, excluding markers. A null
    role or text is treated as empty. An empty ``turns`` array yields an empty string, and null yields null.
    Duplicate rows are kept. Input columns are preserved unless they share a name with an output column.
    """
    suffix = template.end + "\n"

    def render_turn(msg: Column) -> Column:
        return concat(
            lit(template.begin),
            msg["role"],
            lit(template.body),
            msg["text"],
            lit(suffix),
        )

    def get_loss_span(msg: Column, turn_end: Column) -> Column:
        text_end = turn_end - len(suffix)
        return when(
            msg["role"].isin(*trained_roles),
            span(text_end - length(msg["text"]), text_end),
        )

    escaped = transform(
        "turns",
        lambda msg: turn(template.escape(msg["role"]), template.escape(msg["text"])),
    )
    df = pack_rows(chats, escaped=escaped).withColumn(
        "written", transform("escaped", render_turn)
    )
    end_offsets = running(transform("written", lambda text: length(text)), operator.add)
    loss_spans = array_compact(zip_with("escaped", end_offsets, get_loss_span))
    df = df.withColumns(
        {"formatted": array_join("written", ""), "loss_spans": loss_spans}
    )
    return unpack_rows(df, "formatted", "loss_spans")
