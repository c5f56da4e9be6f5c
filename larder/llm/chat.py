"""Chat records of several layouts as one training format, in DataFrame functions only.

A record's layout is told by a hash of the field paths that it fills. The hash
selects a declarative mapping to canonical turns, which one template then
writes out as pieces of text with a loss flag each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Turns = Callable[[Callable[[str], Column]], Column]


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _pair(*fields: str) -> Turns:
    """A user turn from all fields but the last, and an assistant turn from the last."""
    return lambda of: F.array(_turn(F.lit("user"), F.concat_ws("\n", *(of(x) for x in fields[:-1]))), _turn(F.lit("assistant"), of(fields[-1])))


def _list(field: str, role: str, text: str) -> Turns:
    return lambda of: F.transform(of(field), lambda x: _turn(F.when(x[role] == "human", "user").when(x[role] == "gpt", "assistant").otherwise(x[role]), x[text]))


#: Field paths of each known layout and how its record becomes turns; the first layout that fits a set of paths wins.
LAYOUTS: list[tuple[tuple[str, ...], Turns]] = [
    (("role", "text"), lambda of: F.array(_turn(of("role"), of("text")))),
    (("messages[].role", "messages[].content"), _list("messages", "role", "content")),
    (("conversations[].from", "conversations[].value"), _list("conversations", "from", "value")),
    (("instruction", "output"), _pair("instruction", "output")),
    (("instruction", "input", "output"), _pair("instruction", "input", "output")),
    (("prompt", "completion"), _pair("prompt", "completion")),
    (("prompt", "response"), _pair("prompt", "response")),
    (("question", "answer"), _pair("question", "answer")),
]

KNOWN = sorted({path for paths, _ in LAYOUTS for path in paths})


def field_paths(schema: StructType, prefix: str = "") -> list[str]:
    """The paths of all leaf fields; ``[]`` marks the elements of a list."""
    found = []
    for field in schema.fields:
        kind, path = field.dataType, prefix + field.name
        if isinstance(kind, ArrayType):
            kind, path = kind.elementType, path + "[]"
        found += field_paths(kind, path + ".") if isinstance(kind, StructType) else [path]
    return found


def canonical_turns(records: DataFrame) -> Column:
    """The turns of each record: a list of (role, text). Unknown fields are ignored.

    A record that fills only some fields of a layout is still read by it, with
    empty text for the rest; one that fills none gives no turn, except a bare
    turn row, which gives an empty turn. Where fields of several layouts are
    filled, the layout with the most fields, all of them filled, is read; if
    none is whole, the first with any field filled.
    """
    paths = [x for x in field_paths(records.schema) if x in KNOWN]
    filled = F.concat_ws("\n", *(F.when(records[x.split("[]")[0]].isNotNull(), x) for x in sorted(paths)))
    fingerprint = F.xxhash64(filled)
    seen: set[tuple[str, ...]] = set()
    turns = F.when(F.lit(False), F.array(_turn(F.lit(""), F.lit(""))))
    for fields, read in LAYOUTS:
        if not set(fields) <= set(paths):
            continue
        least = 0 if fields == ("role", "text") else 1
        sets = [s for n in range(len(fields), least - 1, -1) for s in combinations(sorted(fields), n) if s not in seen]
        whole = {tuple(sorted(other)) for other, _ in LAYOUTS if other != fields and set(other) <= set(paths)}
        sets = [s for s in sets if s not in whole]
        seen.update(sets)
        if sets:
            fits = reduce(Column.__or__, (fingerprint == F.xxhash64(F.lit("\n".join(s))) for s in sets))
            turns = turns.when(fits, read(lambda name: records[name]))
    # Mixed records have fingerprints of their own.
    present = sorted((x for x in LAYOUTS if set(x[0]) <= set(paths)), key=lambda x: -len(x[0]))
    for every in (Column.__and__, Column.__or__):
        for fields, read in present:
            turns = turns.when(reduce(every, (records[x.split("[]")[0]].isNotNull() for x in fields)), read(lambda name: records[name]))
    return F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>"))


#: What the template writes around a turn. No text can hold it, since texts are escaped.
OPEN, CLOSE = "<|turn|>", "<|end|>\n"
#: Characters that begin control strings of this and other templates (such as ``</s>`` or ``[INST]``), and what stands for them.
ESCAPES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;")]


def escape(text: Column) -> Column:
    return reduce(lambda t, x: F.replace(t, F.lit(x[0]), F.lit(x[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, x: F.replace(t, F.lit(x[1]), F.lit(x[0])), reversed(ESCAPES), text)


def _pieces(turn: Column) -> Column:
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("&#10;"))
    return F.array(piece(F.concat(F.lit(OPEN), role, F.lit("\n")), F.lit(False)), piece(escape(turn["text"]), turn["role"] == "assistant"), piece(F.lit(CLOSE), F.lit(False)))


def format_chats(records: DataFrame, id: str = "conv_id", order: str | None = "turn") -> DataFrame:
    """Write each conversation in the training template.

    Records with the same ``id`` form one conversation, in the order of the
    column ``order`` (then of their turns), or each stands alone when ``order``
    is None. Returns ``id`` and ``pieces``, a list of (text, loss): the texts
    joined are the formatted conversation, and ``loss`` marks what a model is
    trained to write, the assistant's texts.

    Null roles and texts count as empty. Records with a null id form one
    conversation, repeated rows repeat their turn, and an empty table gives none.
    A conversation is one row, so it must fit a task, however long.
    """
    turns = canonical_turns(records)
    if order is None:
        chats = records.select(records[id], turns.alias("turns"))
    else:
        rows = records.select(records[id], F.struct(records[order].alias("order"), turns.alias("turns")).alias("row"))
        chats = rows.groupBy(id).agg(F.flatten(F.array_sort(F.collect_list("row"))["turns"]).alias("turns"))
    return chats.select(id, F.flatten(F.transform("turns", _pieces)).alias("pieces"))


def formatted(pieces: Column) -> Column:
    """The text of a conversation as a model reads it."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def loss_text(pieces: Column) -> Column:
    """The original text under the loss mask."""
    return unescape(F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: p["text"]), ""))


def parse_chat(text: Column) -> Column:
    """Read the turns back from a formatted conversation: a list of (role, text)."""
    parts = F.split(text, CLOSE.replace("|", "\\|"), -1)
    parts = F.slice(parts, 1, F.size(parts) - 1)
    role = lambda x: F.substring_index(x, "\n", 1)
    return F.transform(parts, lambda x: F.struct(
        unescape(F.replace(F.substr(role(x), F.lit(len(OPEN) + 1)), F.lit("&#10;"), F.lit("\n"))).alias("role"),
        unescape(F.substr(x, F.length(role(x)) + 2)).alias("text")))
