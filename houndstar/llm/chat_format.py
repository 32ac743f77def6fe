"""Conversations of differing layouts, formatted for chat training with a mask of the text to learn.

Chat data comes as rows per turn, as lists of messages or as prompt and
response columns, often merged into one wide table where each record fills the
fields of its own layout. The set of nested fields that a record fills is
hashed; the hash selects a declared layout, which says which fields hold the
roles and texts.

The template writes a turn as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. Inside texts ``<|`` gets a backslash in
between (and ``<\\|`` a further one), so no text can open or close a turn, and
taking one backslash away restores it. Roles are written as in URLs, which
leaves ordinary names as they are.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


class Turn(NamedTuple):
    """Where a turn's role and text stand. ``texts`` that hold a value are joined by line breaks."""

    texts: tuple[str, ...]
    role: str = ""  #: a fixed role
    role_field: str = ""  #: or the field that holds it
    position_field: str = ""  #: the turn's number, where turns are rows; else turns are numbered as they stand


class Layout(NamedTuple):
    """A layout holds for records that fill all fields of ``needs`` and any of ``may``.

    With ``each``, the turn's fields are those of every item of that list.
    """

    name: str
    turns: tuple[Turn, ...]
    needs: tuple[str, ...] = ()
    may: tuple[str, ...] = ()
    each: str = ""
    #: Other names that the layout uses for the roles ``user`` and ``assistant``.
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout("turn rows", (Turn(("text",), role_field="role", position_field="turn"),), may=("turn", "role", "text")),
    Layout("messages", (Turn(("content",), role_field="role"),), needs=("messages[].role",), may=("messages[].content",), each="messages"),
    Layout("from and value", (Turn(("value",), role_field="from"),), needs=("conversations[].from",), may=("conversations[].value",),
           each="conversations", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("prompt and response", (Turn(("system",), "system"), Turn(("prompt",), "user"), Turn(("response",), "assistant")),
           needs=("prompt",), may=("system", "response")),
    Layout("instruction", (Turn(("system",), "system"), Turn(("instruction", "input"), "user"), Turn(("output",), "assistant")),
           needs=("instruction",), may=("system", "input", "output")),
)


def _filled(schema: T.StructType) -> dict[str, Column]:
    """Each field path of a table (``list[].child`` for lists of structs) and whether a record fills it."""
    found = {}
    for field in schema.fields:
        column, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            for child in kind.elementType.fields:
                found[f"{field.name}[].{child.name}"] = F.exists(column.getField(child.name), lambda value: value.isNotNull())
        else:
            found[field.name] = column.isNotNull()
    return found


def _fingerprint(paths: list[Column] | list[str]) -> Column:
    return F.xxhash64(F.concat_ws("\n", *[F.lit(p) if isinstance(p, str) else p for p in paths]))


def _fingerprints(layout: Layout, order: list[str]) -> list[Column]:
    """The hashes of every set of fields with which the layout holds."""
    may = [p for p in layout.may if p in order]
    subsets = [set(layout.needs) | set(some) for n in range(len(may) + 1) for some in combinations(may, n)]
    return [_fingerprint([p for p in order if p in subset]) for subset in subsets]


def _turn(turn: Turn, position: Column, field, roles: dict[str, str]) -> Column:
    role = F.lit(turn.role) if turn.role else F.coalesce(field(turn.role_field).cast("string"), F.lit(""))
    for other, name in roles.items():
        role = F.when(role == other, name).otherwise(role)
    return F.struct(position.cast("long").alias("position"), role.alias("role"),
                    F.concat_ws("\n", *[field(t).cast("string") for t in turn.texts]).alias("text"))


def _turns(layout: Layout, columns: set[str]) -> Column:
    """The turns of a record in this layout; turns with a fixed role and no text are left out."""
    roles = dict(layout.roles)
    if layout.each:
        def read(item: Column, i: Column) -> Column:
            return _turn(layout.turns[0], i, item.getField, roles)

        return F.transform(F.col(f"`{layout.each}`"), read)
    field = lambda name: F.col(f"`{name}`") if name in columns else F.lit(None).cast("string")
    turns = [_turn(t, field(t.position_field) if t.position_field else F.lit(i), field, roles) for i, t in enumerate(layout.turns)]
    given = [F.lit(True) if t.role_field else F.coalesce(*[field(x).cast("string") for x in t.texts]).isNotNull() for t in layout.turns]
    return F.filter(F.array(*[F.when(g, t) for g, t in zip(given, turns)]), lambda t: t.isNotNull())


def canonical_turns(records: DataFrame, id_column: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``layout`` and ``turns`` (position, role and text) of every record.

    Fields that no layout names are ignored. A record that fits no layout has a
    null layout and no turns. A record without any value is an empty turn where
    the table has a column of the layout for turn rows, since each of its
    fields may be missing.
    """
    filled = _filled(T.StructType([f for f in records.schema.fields if f.name != id_column]))
    known = [p for layout in layouts for p in (*layout.needs, *layout.may)]
    order = sorted(p for p in filled if p in known)
    usable = [x for x in layouts if set(x.needs) <= set(order) and set(order) & {*x.needs, *x.may}]
    keyed = records.withColumn("__layout", _fingerprint([F.when(filled[p], F.lit(p)) for p in order]))
    name = turns = None
    for layout in usable:
        fits = F.col("__layout").isin(_fingerprints(layout, order))
        found = _turns(layout, set(records.columns))
        name = F.when(fits, layout.name) if name is None else name.when(fits, layout.name)
        turns = F.when(fits, found) if turns is None else turns.when(fits, found)
    none = F.array().cast("array<struct<position:bigint,role:string,text:string>>")
    return keyed.select(F.col(f"`{id_column}`").alias("conv_id"), (F.lit(None).cast("string") if name is None else name).alias("layout"),
                        (none if turns is None else F.coalesce(turns, none)).alias("turns"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(records: DataFrame, id_column: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    The mask has one entry per turn, whose numbers of code points ``before``,
    ``learned`` and ``after`` cover the formatted text without a gap; the
    learned ones are the assistant's text. Turns stand by position, those
    without one first; where positions are equal, by role and text, so repeated
    rows stay and the result doesn't depend on the order of rows. Null roles and
    texts count as empty. Rows with a null id form one conversation. A
    conversation must fit in one row. An empty table gives an empty result.
    """
    turns = canonical_turns(records, id_column, layouts)
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.flatten(F.collect_list("turns"))).alias("turns"))
    placed = whole.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"), _escape(t["text"]).alias("text"),
        (t["role"] == LEARNED_ROLE).alias("learn"))).alias("turns"))
    long = lambda column: F.length(column).cast("long")

    def mask(t: Column) -> Column:
        learned = F.when(t["learn"], long(t["text"])).otherwise(F.lit(0).cast("long"))
        before = long(t["head"]) + F.when(t["learn"], 0).otherwise(long(t["text"]))
        return F.struct(before.alias("before"), learned.alias("learned"), F.lit(len(END)).cast("long").alias("after"))

    return placed.select("conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
                         F.transform("turns", mask).alias("loss_mask"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The reverse of :func:`format_conversations`: ``conv_id``, ``turns``, ``learned`` and ``formatted_chars``.

    ``turns`` holds roles and texts, ``learned`` joins what the mask marks; both are as they were before formatting.
    """
    pieces = F.split("formatted", r"<\|im_end\|>\n", -1)
    split = formatted.select("*", F.slice(pieces, F.lit(1), F.size(pieces) - 1).alias("pieces"))

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(F.url_decode(F.substr(head, F.lit(len(START) + 1))).alias("role"),
                        _unescape(F.substr(piece, F.length(head) + 2)).alias("text"))

    learned = F.zip_with("pieces", "loss_mask", lambda piece, m: F.substr(piece, (m["before"] + 1).cast("int"), m["learned"].cast("int")))
    return split.select("conv_id", F.transform("pieces", turn).alias("turns"),
                        F.array_join(F.transform(learned, _unescape), "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
