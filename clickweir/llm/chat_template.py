"""Format normalized chat turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.documents import text_or_empty
from clickweir.llm.spans import SPANS_TYPE
from clickweir.llm.tasks import map_rows, materialize

SECTION_TURNS = 1_000
PIECE_CHARS = 1 << 20

_POSITION_FIELDS = {
    "conv_id": pa.int64(),
    "section": pa.int64(),
    "piece": pa.int64(),
    "is_whole": pa.bool_(),
}
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_PARSED_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "turns": _TURNS_TYPE,
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
FORMATTED_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, "text": pa.string(), "loss_mask": SPANS_TYPE}
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat template that formats each turn as `{opener} {role}: {text}{closer}\n`.

    Control strings in roles and text are escaped to prevent turn injection: the opener as `\o`, the closer as
    `\c`, a colon in a role as `\d`, and the backslash as `\\`.
    """

    opener: str = "###"
    closer: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        for marker in (self.opener, self.closer):
            if (
                not marker
                or marker[0] in "ocd:"
                or "\\" in marker
                or self.opener == self.closer
            ):
                raise ValueError(
                    f"The marker {marker!r} could be confused with an escape or with the other marker."
                )
        if any(
            self.closer.startswith(self.closer[i:]) for i in range(1, len(self.closer))
        ):
            raise ValueError(
                "The closer must not end as it begins, or a text's last characters could start it early."
            )

    @cached_property
    def _escapes(self) -> dict[str, str]:
        return {"\\": r"\\", self.opener: r"\o", self.closer: r"\c", ":": r"\d"}

    def escape(self, text: str, is_role: bool = False) -> str:
        control_strings = list(self._escapes)[: None if is_role else -1]
        return re.sub(
            "|".join(map(re.escape, control_strings)),
            lambda match: self._escapes[match[0]],
            text,
        )

    def unescape(self, text: str) -> str:
        unescape_map = {escaped: control for control, escaped in self._escapes.items()}
        return re.sub(r"\\[\\ocd]", lambda match: unescape_map[match[0]], text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a turn."""
        return (
            f"{self.opener} {self.escape(role, is_role=True)}: ",
            self.escape(text),
            f"{self.closer}\n",
        )

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        *turns, remainder = formatted_text.split(f"{self.closer}\n")
        if remainder or not all(turn.startswith(f"{self.opener} ") for turn in turns):
            raise ValueError("The text wasn't written with this template.")
        for turn in turns:
            role, _, text = turn.removeprefix(f"{self.opener} ").partition(": ")
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as each conversation's `text` and `loss_mask`.

    The mask lists the spans (`start`, `end`, in code points) of the trained role's messages. A conversation normally
    produces one row with `is_whole` set. Very long ones are split into a new `section` every 1,000 turn numbers, so
    they can be rendered in parallel, and into a new `piece` after `piece_chars` characters. Turns are never split.

    Null roles and text are treated as empty strings. Null turn numbers sort first, ties are broken by role and text,
    and duplicate rows are preserved. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    section_col = F.greatest(
        F.expr(f"bigint(turn) div {SECTION_TURNS}"), F.lit(0)
    ).alias("section")
    content_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    df = turns_df.select(
        F.col("conv_id").cast("bigint"), section_col, "turn", *content_cols
    )
    multi_section_df = materialize(
        df.where("section > 0")
        .select("conv_id", F.lit(True))
        .distinct()
        .toDF("spread_id", "is_spread")
    )
    df = df.join(
        multi_section_df, F.col("conv_id").eqNullSafe(F.col("spread_id")), "left"
    ).repartition("conv_id", "section")
    df = df.sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    df = df.select("conv_id", "section", "is_spread", "role", "text")
    return map_rows(
        df,
        partial(_render, template=template, piece_chars=piece_chars),
        FORMATTED_SCHEMA,
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each row from `format_conversations` into `turns`, unescaped `loss_text` and `formatted_chars`."""
    return map_rows(
        formatted_df.select(*FORMATTED_SCHEMA.names),
        partial(read_pieces, template=template),
        _PARSED_SCHEMA,
    )


def read_pieces(rows: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for *position, text, loss_mask in rows:
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in loss_mask
        )
        yield *position, list(template.parse(text)), loss_text, len(text)


def _render(
    rows: Iterator[tuple], template: ChatTemplate, piece_chars: int
) -> Iterator[tuple]:
    for (*section_key, is_multi_section), turns in groupby(rows, itemgetter(0, 1, 2)):
        piece_index = 0
        parts = []
        loss_mask = []
        length = 0
        for *_, role, text in turns:
            if length >= piece_chars:
                yield *section_key, piece_index, False, "".join(parts), loss_mask
                piece_index = piece_index + 1
                parts = []
                loss_mask = []
                length = 0
            prefix, body, suffix = template.render(role, text)
            if role == template.trained_role:
                loss_mask.append(
                    (length + len(prefix), length + len(prefix) + len(body))
                )
            parts += (prefix, body, suffix)
            length += len(prefix) + len(body) + len(suffix)
        yield *section_key, piece_index, not (is_multi_section or piece_index), "".join(
            parts
        ), loss_mask
