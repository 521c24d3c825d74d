"""Normalize chat records with different layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths. The first record with a new fingerprint is matched
to a `ChatLayout`, a declarative mapping, which is cached for all records with that fingerprint. One table can
therefore mix prompts, instructions and message lists from any number of sources, and a new source needs only a new
entry in `CHAT_LAYOUTS`.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.tasks import map_rows

# Maps dataset-specific role names to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class FixedRoleTurn:
    """One turn with a fixed role, whose text joins the fields at `paths`. An `optional` turn is skipped if empty."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.paths[0]}

    def turns(self, record: dict) -> Iterator[tuple]:
        texts = [_coerce_to_text(_at(record, path)) for path in self.paths]
        if any(texts) or not self.optional:
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the list at `path`, or one for the record itself. `role` and `text` are field paths."""

    path: str | None
    role: str
    text: str
    aliases: Mapping[str, str] | None = None

    def required_paths(self) -> set[str]:
        return {f"{self.path}[].{self.role}"} if self.path else {self.role}

    def turns(self, record: dict) -> Iterator[tuple]:
        for message in _at(record, self.path) if self.path else [record]:
            role = _coerce_to_text(_at(message, self.role))
            yield (self.aliases or {}).get(role, role), _coerce_to_text(
                _at(message, self.text)
            )


@dataclass(frozen=True)
class ChatLayout:
    name: str
    parts: tuple[FixedRoleTurn | TurnList, ...]

    def required_paths(self) -> set[str]:
        return set().union(*(part.required_paths() for part in self.parts))


_SYSTEM_TURN = FixedRoleTurn("system", ("system",), optional=True)

# Order matters: a record uses the first layout whose required paths are all present.
CHAT_LAYOUTS = (
    ChatLayout("messages", (_SYSTEM_TURN, TurnList("messages", "role", "content"))),
    ChatLayout(
        "authored_messages", (TurnList("messages", "author.role", "content.parts"),)
    ),
    ChatLayout(
        "speakers",
        (_SYSTEM_TURN, TurnList("conversations", "from", "value", ROLE_ALIASES)),
    ),
    ChatLayout("contents", (TurnList("contents", "role", "parts", ROLE_ALIASES),)),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "instruction_response",
        (
            FixedRoleTurn("user", ("instruction", "context")),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "prompt_response",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "question_answer",
        (FixedRoleTurn("user", ("question",)), FixedRoleTurn("assistant", ("answer",))),
    ),
    ChatLayout("single_turn", (TurnList(None, "role", "text"),)),
)

_TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
        "layout": pa.string(),
        "fingerprint": pa.string(),
    }
)


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = CHAT_LAYOUTS,
    first_turn: str | None = None,
) -> DataFrame:
    """Parse rows of `conv_id` and JSON `record` into turns: `conv_id`, `turn`, `role`, `text`, `layout`, `fingerprint`.

    Turns are numbered from 0, or from the column named by `first_turn` when a conversation spans several records.
    Null or missing roles and texts become empty strings. A record that is null, is invalid JSON or matches no layout
    is preserved as one row with a null `layout` and `role`, and the raw record as `text`. Duplicate rows produce
    duplicate turns, and other columns are ignored.
    """
    start = F.col(first_turn) if first_turn else F.lit(0)
    rows = records.select(
        F.col("conv_id").cast("bigint"),
        start.cast("bigint"),
        F.col("record").cast("string"),
    )
    return map_rows(
        rows.toDF("conv_id", "start", "record"),
        partial(_parse_turns, layouts=layouts),
        _TURN_SCHEMA,
    )


def field_paths(value, path: str = "") -> set[str]:
    """Return the paths of all fields in a JSON value. All elements of a list share the path `name[]`."""
    paths = set()
    if isinstance(value, dict):
        for name, child in value.items():
            segment = name if name.isidentifier() else json.dumps(name)
            child_path = f"{path}.{segment}" if path else segment
            paths |= {child_path, *field_paths(child, child_path)}
    elif isinstance(value, list):
        paths.update(*(field_paths(child, f"{path}[]") for child in value))
    return paths


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b(
        "\n".join(sorted(paths)).encode(), digest_size=16
    ).hexdigest()


def _parse_turns(
    rows: Iterator[tuple], layouts: Sequence[ChatLayout]
) -> Iterator[tuple]:
    layout_cache: dict[str, ChatLayout | None] = {}
    for conv_id, start, raw_record in rows:
        try:
            record = json.loads(raw_record or "")
            paths = field_paths(record)
        except (ValueError, RecursionError):
            record, paths = None, set()
        key = fingerprint(paths)
        if key not in layout_cache:
            layout_cache[key] = next(
                (layout for layout in layouts if layout.required_paths() <= paths), None
            )
        if (layout := layout_cache[key]) is None:
            yield conv_id, start, None, raw_record, None, key
            continue
        for i, (role, text) in enumerate(
            turn for part in layout.parts for turn in part.turns(record)
        ):
            yield conv_id, (
                None if start is None else start + i
            ), role, text, layout.name, key


def _at(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _coerce_to_text(value) -> str:
    """Extract the text from a string, an object with a `text` field, or a list of these.

    Null becomes an empty string, and other values are serialized as JSON. Lone surrogates are replaced with `?`.
    """
    if isinstance(value, list):
        return "".join(map(_coerce_to_text, value))
    if isinstance(value, dict) and "text" in value:
        return _coerce_to_text(value["text"])
    if value is not None and not isinstance(value, str):
        value = json.dumps(value, ensure_ascii=False)
    return (value or "").encode(errors="replace").decode()
