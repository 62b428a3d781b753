"""Conversations of any known layout as one training text with a loss mask.

The fields that hold a value in a row name its layout: their sorted nested paths
are hashed, and the hash selects a declarative mapping to turns of (role, text).
Rows that hold one turn each are then gathered by conversation. Turns are
written with marks between them; what looks like a mark or a control string of
common chat templates inside a text is escaped and can be restored exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Beginnings of control strings: our own marks and those of common templates.
_CONTROL = r"(<)(\|)|(<)(/?s>)|(\[)(/?INST\])|(<)(</?SYS>>)"
_TURNS = "array<struct<role: string, text: string>>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash goes into each, and before each backslash."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1$3$5$7\\$2$4$6$8")


def restored(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


@dataclass(frozen=True)
class Layout:
    """Field paths of a table, the turns of a row as a column, and the paths that may be null in a row."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]
    optional: tuple[str, ...] = field(default=())

    def fingerprints(self) -> list[str]:
        return [fingerprint([*(set(self.paths) - set(self.optional)), *more]) for n in range(len(self.optional) + 1) for more in combinations(self.optional, n)]


def fingerprint(paths: list[str]) -> str:
    """Hash of the sorted nested field paths."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


#: Speakers of shared conversations by their usual role names.
_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _listed(column: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(column, lambda turn: F.struct(turn[role].cast("string").alias("role"), turn[text].cast("string").alias("text")))


def _shared() -> Column:
    names = F.create_map(*(F.lit(name) for pair in _ROLES.items() for name in pair))
    role = lambda turn: F.coalesce(F.element_at(names, F.coalesce(turn["from"], F.lit(""))), turn["from"])
    return F.transform("conversations", lambda turn: F.struct(role(turn).alias("role"), turn["value"].alias("text")))


def _spoken(*turns: tuple[str, Callable[[], Column]]) -> Callable[[], Column]:
    return lambda: F.array(*(F.struct(F.lit(role).alias("role"), text().cast("string").alias("text")) for role, text in turns))


LAYOUTS = {
    "messages": Layout(("messages.content", "messages.role"), _listed("messages", "role", "content")),
    "shared conversations": Layout(("conversations.from", "conversations.value"), _shared),
    "prompt and response": Layout(("prompt", "response"), _spoken(("user", lambda: F.col("prompt")), ("assistant", lambda: F.col("response"))), ("response",)),
    "prompt and completion": Layout(("completion", "prompt"), _spoken(("user", lambda: F.col("prompt")), ("assistant", lambda: F.col("completion"))), ("completion",)),
    "instruction": Layout(("instruction", "output"), _spoken(("user", lambda: F.col("instruction")), ("assistant", lambda: F.col("output"))), ("output",)),
    "instruction with input": Layout(("input", "instruction", "output"), _spoken(
        ("user", lambda: F.concat_ws("\n", "instruction", "input")), ("assistant", lambda: F.col("output"))), ("output",)),
}
#: A row for each turn; it is chosen only for tables that hold none of the others.
ONE_TURN = Layout(("role", "text", "turn"), lambda: F.array(F.struct("role", "text")), ("role", "text", "turn"))


def field_paths(schema: T.StructType, above: str = "") -> list[str]:
    """Paths of the innermost fields, through structs and arrays."""
    found = []
    for part in schema:
        kind = part.dataType.elementType if isinstance(part.dataType, T.ArrayType) else part.dataType
        found += field_paths(kind, f"{above}{part.name}.") if isinstance(kind, T.StructType) else [above + part.name]
    return found


def _layouts_in(schema: T.StructType) -> dict[str, Layout]:
    there = set(field_paths(schema))
    found = {name: layout for name, layout in LAYOUTS.items() if there >= set(layout.paths)}
    return found or ({"one turn": ONE_TURN} if there >= set(ONE_TURN.paths) else {})


def turns_of(rows: DataFrame) -> Column:
    """The turns of each row by its layout; null where the fields with a value fit none."""
    layouts = _layouts_in(rows.schema)
    known = sorted({path for layout in layouts.values() for path in layout.paths})
    present = F.sha2(F.array_join(F.filter(F.array(*(F.when(F.col(path.split(".")[0]).isNotNull(), F.lit(path)) for path in known)), lambda p: p.isNotNull()), "\n").cast("binary"), 256) if known else F.lit("")
    turns = F.lit(None).cast(_TURNS)
    for layout in layouts.values():
        turns = F.when(present.isin(layout.fingerprints()), layout.turns().cast(_TURNS)).otherwise(turns)
    return turns


def gathered(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, turns) of a table with a (turn, role, text) row per turn, by turn, then role and text; a row without a turn number comes first."""
    said = rows.select(id_col, F.struct("turn", turns_of(rows).alias("turns")).alias("said"))
    return said.groupBy(id_col).agg(F.flatten(F.transform(F.array_sort(F.collect_list("said")), lambda one: one["turns"])).alias("turns"))


def format_chats(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: the id, ``segments`` (array of text and in_loss) and ``formatted``, the segments' texts joined.

    ``rows`` has a row per turn (columns turn, role, text) or per conversation in
    any of ``LAYOUTS``, also mixed in one table; a row that fits no layout has
    no segments and an empty text, one without an answer has an empty answer. Only what an assistant says is in the loss.
    Null roles and texts count as empty. Rows that repeat a turn are all kept.
    Other columns are not read. A conversation must fit into one cell.
    """
    chats = gathered(rows, id_col) if ONE_TURN in _layouts_in(rows.schema).values() else rows.select(id_col, turns_of(rows).alias("turns"))
    role = lambda turn: F.coalesce(turn["role"], F.lit(""))
    segment = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
    segments = F.flatten(F.transform(F.coalesce("turns", F.array().cast(_TURNS)), lambda turn: F.array(
        segment(F.concat(F.lit(TURN), escaped(role(turn)), F.lit(TEXT)), F.lit(False)),
        segment(escaped(F.coalesce(turn["text"], F.lit(""))), role(turn) == "assistant"),
        segment(F.lit(END), F.lit(False)))))
    return chats.select(id_col, segments.alias("segments")).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        restored(F.substring_index(F.substr(piece, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"), restored(F.substring_index(piece, TEXT, -1)).alias("text")))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and read them back: number and digest of the turns, length and digest of the text in the loss, length of the whole."""
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: restored(s["text"])), "")
    return format_chats(rows).select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
