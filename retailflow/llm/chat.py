r"""Format conversations of typed content parts as training text with a loss mask.

    <turn>user
    What is this?<image:1></turn>
    <turn>assistant
    A receipt.</turn>

In roles and text, backslashes are doubled and a `<` that would open a template tag is escaped as
`\[`. This prevents content from injecting a turn or a placeholder, and is fully reversible.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from retailflow.functions.columns import ColumnOrName
from retailflow.llm.batches import iter_rows, to_record_batches
from retailflow.llm.frames import text_or_empty

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ATTACHMENT = pa.struct(
    {
        "type": pa.string(),
        "uri": pa.string(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
SEGMENT = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "segment": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN),
        "attachments": pa.list_(_ATTACHMENT),
        "attachment_tokens": pa.int64(),
    }
)

_TAG_START = re.compile(r"<(?=/?turn|image|audio|document)")
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)
_ESCAPED = {"\\": "\\", "[": "<", "n": "\n"}
_TURN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """Settings for the roles included in the loss, attachment token costs and row size limits."""

    loss_roles: tuple[str, ...] = ("assistant",)
    image_patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256
    section_turns: int = 1024
    segment_chars: int = 1 << 20


def text_parts(text: ColumnOrName) -> Column:
    """Build the `parts` array for a text-only turn."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text_or_empty(text).alias("text"))
    )


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `parts`) as text rows with the `SEGMENT` schema.

    Each part is a struct whose fields depend on its `type`: `text` uses `text`, `image` uses
    `width` and `height`, `audio` uses `seconds`, and `document` uses `pages`. The last three also
    have a `uri`. Placeholders are numbered by position in the row's `attachments`. Offsets are in
    code points, and `loss_spans` cover only `loss_roles` text, excluding tags and placeholders.

    Most conversations produce one row. Longer ones are split at turn boundaries: first by turn
    number into sections that separate tasks can format, then into segments at `segment_chars`. To
    rebuild the full text, concatenate the rows ordered by `section` and `segment`, nulls last.

    Null turn numbers sort last, ties are broken by role and parts, and duplicate turns are kept.
    Null ids form one conversation. A null role, text or parts list is treated as empty, a part of
    unknown type is treated as text, and an attachment of unknown size costs one token.
    """
    sectioned_turns = turns.select(
        F.col("conv_id").cast("long"),
        _section(chat_format).alias("section"),
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        "parts",
    )
    sorted_turns = sectioned_turns.repartition(
        "conv_id", "section"
    ).sortWithinPartitions("conv_id", "section", "turn", "role", "parts")
    return sorted_turns.mapInArrow(
        partial(_format, chat_format=chat_format), from_arrow_schema(SEGMENT)
    )


def find_multi_section_conversations(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Return each distinct `conv_id` that has a turn outside the first section.

    For all other conversations, `format_conversations` emits the rows contiguously and in order.
    """
    return (
        turns.where(~_section(chat_format).eqNullSafe(0)).select("conv_id").distinct()
    )


def escape(text: str) -> str:
    return _TAG_START.sub(r"\\[", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPE.sub(lambda match: _ESCAPED[match[1]], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a segment into one (role, text) pair per turn, leaving placeholders in the text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class SegmentBuilder:
    """Builds a segment turn by turn, dispatching each part to the visitor for its type."""

    def __init__(self, chat_format: ChatFormat):
        self.length = self._turns = 0
        self._format, self._learned = chat_format, False
        self._written = []
        self._open_text = []
        self._loss_spans = []
        self._attachments = []
        self._visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }

    def add_turn(self, role: str, parts: Iterable[dict | None]) -> None:
        self._turns += 1
        self._learned = role in self._format.loss_roles
        self._write("<turn>" + escape(role).replace("\n", r"\n") + "\n")
        for part in filter(None, parts):
            self._visitors.get(part.get("type"), self.visit_text)(part)
        self._close_text()
        self._write("</turn>\n")

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, since a tag could span several.
        self._open_text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        patch_size = self._format.image_patch_pixels
        n_cols, n_rows = (
            math.ceil(_size(part, dim) / patch_size) for dim in ("width", "height")
        )
        self._attach(part, n_cols * n_rows)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            part, _size(part, "seconds") * self._format.audio_tokens_per_second
        )

    def visit_document(self, part: dict) -> None:
        self._attach(part, _size(part, "pages") * self._format.tokens_per_page)

    def row(self) -> dict:
        return {
            "n_turns": self._turns,
            "text": "".join(self._written),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "attachment_tokens": sum(
                attachment["n_tokens"] for attachment in self._attachments
            ),
        }

    def _attach(self, part: dict, n_tokens: float) -> None:
        self._close_text()
        placement = {"start": self.length, "n_tokens": max(math.ceil(n_tokens), 1)}
        self._attachments.append(
            {"type": part["type"], "uri": part.get("uri")} | placement
        )
        self._write(f"<{part['type']}:{len(self._attachments)}>")

    def _close_text(self) -> None:
        text, self._open_text = escape("".join(self._open_text)), []
        if text and self._learned:
            self._loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self._write(text)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self.length += len(text)


def _section(chat_format: ChatFormat) -> Column:
    return F.floor(F.col("turn").cast("long") / chat_format.section_turns)


def _size(part: dict, field: str) -> float:
    """Return an attachment's size field, or 0 if it is missing or out of range."""
    value = part.get(field) or 0
    return value if 0 < value < 1 << 24 else 0


def _format(
    batches: Iterable[pa.RecordBatch], chat_format: ChatFormat
) -> Iterator[pa.RecordBatch]:
    sections = groupby(iter_rows(batches), itemgetter("conv_id", "section"))
    rows = (
        {"conv_id": conv_id, "section": section, "segment": segment_idx} | segment
        for (conv_id, section), turns in sections
        for segment_idx, segment in enumerate(_build_segments(turns, chat_format))
    )
    return to_record_batches(rows, SEGMENT, "text")


def _build_segments(turns: Iterable[dict], chat_format: ChatFormat) -> Iterator[dict]:
    builder = SegmentBuilder(chat_format)
    for turn in turns:
        if builder.length >= chat_format.segment_chars:
            yield builder.row()
            builder = SegmentBuilder(chat_format)
        builder.add_turn(turn["role"], turn["parts"] or [])
    yield builder.row()
