"""Normalise chat records to canonical turns, detecting each record's layout by its schema fingerprint.

Field paths look like ``response.text`` or ``messages[].role``. A record's fingerprint hashes only
the paths that some layout reads, so ids, metadata and key order do not affect it.
To support a new layout, add a ``ChatLayout``; no other code changes are needed.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import md5
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    from_json,
    is_variant_null,
    isnotnull,
    isnull,
    left,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    octet_length,
    raise_error,
    sort_array,
    struct,
    substr,
    to_json,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from supplyplan.llm.frames import pack_rows, unpack_rows

# ``parse_json`` treats strings with more characters than this as syntax errors. ``from_json`` has a configurable limit.
LARGE_RECORD_THRESHOLD_BYTES = 20_000_000
LARGE_JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct. A null role or text becomes an empty string."""
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class TurnSpec:
    """A single turn with a fixed role, built by joining its non-empty fields with blank lines.

    The turn is omitted if all of its fields are optional and empty.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        parts = (
            nullif(_extract_text(record, path), lit(""))
            for path in self.required + self.optional
        )
        messages = array(turn(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            messages
            if self.required
            else F.filter(messages, lambda msg: msg["text"] != "")
        )


@dataclass(frozen=True)
class MessageListSpec:
    """One turn per element of the list at ``path``; ``roles`` maps source role names to canonical ones."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    optional = ()

    @property
    def required(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self, record: Column) -> Column:
        def to_turn(msg: Column) -> Column:
            role = _extract_text(msg, self.role)
            mapped_roles = (
                when(role == source, target) for source, target in self.roles.items()
            )
            return turn(coalesce(*mapped_roles, role), _extract_text(msg, self.text))

        return transform(_extract_array(record, self.path), to_turn)


@dataclass(frozen=True)
class ChatLayout:
    """A named chat format, defined by the ordered specs that produce a record's turns."""

    name: str
    parts: tuple[TurnSpec | MessageListSpec, ...]

    def path_sets(self) -> Iterator[frozenset[str]]:
        """Return the required paths combined with each subset of the optional paths."""
        required = frozenset(path for part in self.parts for path in part.required)
        optional = [path for part in self.parts for path in part.optional]
        subsets = chain.from_iterable(
            combinations(optional, count) for count in range(len(optional) + 1)
        )
        return map(required.union, subsets)


def build_qa_layout(name: str, question: str, answer: str, *context: str) -> ChatLayout:
    """Build a layout with one user turn (the question, then optional context) and one assistant turn."""
    return ChatLayout(
        name,
        (
            SYSTEM_TURN,
            TurnSpec("user", (question,), context),
            TurnSpec("assistant", (answer,)),
        ),
    )


SYSTEM_TURN = TurnSpec("system", optional=("system",))

LAYOUTS = (
    ChatLayout("turns", (MessageListSpec("turns", "role", "text"),)),
    ChatLayout(
        "messages", (SYSTEM_TURN, MessageListSpec("messages", "role", "content"))
    ),
    ChatLayout(
        "content parts",
        (SYSTEM_TURN, MessageListSpec("messages", "role", "content[].text")),
    ),
    ChatLayout(
        "speakers",
        (
            SYSTEM_TURN,
            MessageListSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    ChatLayout(
        "dialog",
        (
            MessageListSpec(
                "dialog.utterances", "speaker.role", "text", {"bot": "assistant"}
            ),
        ),
    ),
    build_qa_layout("instruction and output", "instruction", "output", "input"),
    build_qa_layout("instruction and response", "instruction", "response", "context"),
    build_qa_layout("prompt and completion", "prompt", "completion"),
    build_qa_layout("prompt and response", "prompt", "response"),
    build_qa_layout("question and answer", "question", "answer", "context"),
    build_qa_layout("request log", "request.prompt", "response.text"),
)


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into one ``turns`` array per ``conv_id``.

    Turns are ordered by number with nulls last, then by role and text. Duplicate rows are kept, and rows
    with a null id form one conversation. A conversation is one training example, so it must fit in a row.
    """
    msg = turn(col("role"), col("text")).alias("said")
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn").alias("last"), "turn", msg))
    )
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def normalise_chat_records(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` and add its ``fingerprint``, ``layout`` name and ``turns``.

    Null fields are treated as absent. Records that are null, are invalid JSON or match no layout are
    kept with a null layout and null turns; group them by fingerprint to find unsupported layouts.
    Duplicate rows are kept. Input columns are preserved unless they share a name with an output
    column.

    Texts are never truncated, up to Spark's limit of 128 MiB for a parsed record. If a record over
    20 MB cannot be parsed, it is not silently treated as invalid: the job fails with an error that
    includes the row's other columns.
    """
    layout_by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            if (
                layout_by_fingerprint.setdefault(
                    _schema_fingerprint(paths), layout.name
                )
                != layout.name
            ):
                raise ValueError(
                    f"two layouts read the same fields: {', '.join(sorted(paths))}"
                )
    known_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    max_depth = max(len(re.findall(r"\[\]|\.", path)) for path in known_paths) + 1
    record_paths = transform(
        _extract_leaf_paths(col("parsed"), max_depth), lambda path: substr(path, lit(2))
    )
    fingerprint = F.md5(
        array_join(sort_array(array_intersect(record_paths, lit(known_paths))), " ")
    )
    layout_lookup = map_from_arrays(
        lit(list(layout_by_fingerprint)), lit(list(layout_by_fingerprint.values()))
    )
    conversions = (
        when(
            col("layout") == layout.name,
            concat(*(part.turns(col("parsed")) for part in layout.parts)),
        )
        for layout in layouts
    )
    df = pack_rows(records, parsed=_parse_records(records)).withColumn(
        "fingerprint", fingerprint
    )
    df = df.withColumn("layout", try_element_at(layout_lookup, "fingerprint"))
    return unpack_rows(
        df.withColumn("turns", coalesce(*conversions)), "fingerprint", "layout", "turns"
    )


def _parse_records(records: DataFrame) -> Column:
    context = (
        struct("*").dropFields("record")
        if len(records.columns) > 1
        else struct("record")
    )
    error = raise_error(
        concat(
            lit("cannot parse the long record of "), left(to_json(context), lit(300))
        )
    )
    parsed_large = coalesce(
        to_variant_object(
            from_json("record", "map<string, variant>", LARGE_JSON_OPTIONS)
        ),
        error,
    )
    return when(
        octet_length("record") > LARGE_RECORD_THRESHOLD_BYTES, parsed_large
    ).otherwise(try_parse_json("record"))


def _schema_fingerprint(paths: Iterable[str]) -> str:
    return md5(" ".join(sorted(paths)).encode(), usedforsecurity=False).hexdigest()


def _extract_leaf_paths(value: Column, depth: int) -> Column:
    """Return the paths to non-null scalars nested at most ``depth`` levels deep, prefixing each key with a dot."""
    members = try_variant_get(value, "$", "map<string, variant>")
    elements = try_variant_get(value, "$", "array<variant>")
    is_scalar = (
        isnull(members) & isnull(elements) & isnotnull(value) & ~is_variant_null(value)
    )
    scalar_paths = array_repeat(lit(""), is_scalar.cast("int"))
    if depth == 0:
        return scalar_paths

    def get_child_paths(child: Column) -> Column:
        return transform(
            _extract_leaf_paths(child["value"], depth - 1),
            lambda path: concat(child["step"], path),
        )

    def make_child(segment: Column, child: Column) -> Column:
        return struct(segment.alias("step"), child.alias("value"))

    children = coalesce(
        transform(
            map_entries(members),
            lambda kv: make_child(concat(lit("."), kv["key"]), kv["value"]),
        ),
        transform(elements, lambda element: make_child(lit("[]"), element)),
    )
    return coalesce(
        array_distinct(flatten(transform(children, get_child_paths))), scalar_paths
    )


def _extract_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_text(value: Column, path: str) -> Column:
    """Extract the value at a path as a string, concatenating the elements' texts if the path crosses a list."""
    head, is_list, rest = path.partition("[].")
    if is_list:
        return array_join(
            transform(
                _extract_array(value, head),
                lambda element: _extract_text(element, rest),
            ),
            "",
        )
    return try_variant_get(value, f"$.{path}", "string")
