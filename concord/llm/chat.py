"""Chat records of many layouts as one training format.

Data sets keep their turns in different places: a list of messages, a prompt
with its completion, an instruction with an input and an output. Each known
layout is declared in LAYOUTS by the nested fields that it uses. A record's
fingerprint is the hash of the known field paths that it fills, and selects
the layout whose fields turn it into (role, text) turns.

A formatted record marks each turn as

    <|im_start|>role<|im_sep|>text<|im_end|>

Control strings inside roles and texts get a zero-width space after their
first character, or one more if some are there already, so no text can end its
turn or open another one, and taking one away again gives back the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

#: What follows the first character of a control string, by that character: the
#: marks above and those of other common chat formats, which tokenizers may treat alike.
CONTROL = {"<": r"\|[A-Za-z0-9_]+\|>|/?s>|</?SYS>>|bos>|eos>|(?:start|end)_of_turn>", r"\[": r"/?INST\]"}
GAP = "​"


@dataclass(frozen=True)
class Layout:
    """Where records of one kind keep their turns.

    Either `turns` names an array of structs with the fields `role` and `text`,
    or `fields` lists (role, column) in the order of the conversation. Columns in
    `optional` may be empty. Columns of the same role following each other make one turn.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def path_sets(self) -> list[list[str]]:
        """Every set of filled field paths that this layout accepts."""
        if self.turns:
            role, text = f"{self.turns}.{self.role}", f"{self.turns}.{self.text}"
            return [sorted([role, text]), [role], [text]]
        needed = [c for _, c in self.fields if c not in self.optional]
        return [sorted([*needed, *extra]) for n in range(len(self.optional) + 1) for extra in combinations(self.optional, n)]


def _single(name: str, question: str, answer: str, *more: str) -> Layout:
    """One question with its answer, after an optional system text; `more` continues the question."""
    asked = (("user", question), *[("user", c) for c in more])
    return Layout(name, fields=(("system", "system"), *asked, ("assistant", answer)), optional=("system", *more))


LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("message texts", "messages", "role", "text"),
    Layout("conversations", "conversations", "from", "value", roles=(("human", "user"), ("gpt", "assistant"))),
    _single("prompt and completion", "prompt", "completion"),
    _single("prompt and response", "prompt", "response"),
    _single("instruction", "instruction", "output", "input"),
    _single("question and answer", "question", "answer"),
)


def _either(gaps: str) -> str:
    """A pattern for the first character of a control string, given how many gaps follow it."""
    return "|".join(f"{first}(?={GAP}{gaps}(?:{rest}))" for first, rest in CONTROL.items())


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, f"({_either('*')})", f"$1{GAP}")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, f"({_either('+')}){GAP}", "$1")


def _paths(schema: T.StructType) -> set[str]:
    """The field paths of a schema that layouts can name: columns and fields of arrays of structs."""
    found = set()
    for field in schema.fields:
        kind = field.dataType
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            found |= {f"{field.name}.{inner}" for inner in kind.elementType.names}
        elif isinstance(kind, T.StringType):
            found.add(field.name)
    return found


def _filled(path: str) -> Column:
    column, _, inner = path.partition(".")
    return F.exists(column, lambda turn: turn[inner].isNotNull()) if inner else F.col(column).isNotNull()


def fingerprint(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The hash of the field paths that a record fills, of those that some layout uses."""
    known = sorted({p for layout in layouts for paths in layout.path_sets() for p in paths} & _paths(schema))
    return F.xxhash64(F.concat_ws("\n", *[F.when(_filled(p), F.lit(p)) for p in known]))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(layout: Layout, available: set[str]) -> Column:
    """The turns of a record of this layout."""
    if layout.turns:
        inner = {p.partition(".")[2] for p in available if p.startswith(layout.turns + ".")}

        def read(turn: Column) -> Column:
            role = turn[layout.role] if layout.role in inner else F.lit(None).cast("string")
            known = role
            for theirs, ours in layout.roles:
                known = F.when(role == theirs, F.lit(ours)).otherwise(known)
            return _turn(known, turn[layout.text] if layout.text in inner else F.lit(None).cast("string"))

        return F.transform(layout.turns, read)
    texts: list[tuple[str, list[str]]] = []
    for role, column in layout.fields:
        if column in available:
            if texts and texts[-1][0] == role:
                texts[-1][1].append(column)
            else:
                texts.append((role, [column]))
    made = [F.when(F.coalesce(*columns).isNotNull(), _turn(F.lit(role), F.concat_ws("\n\n", *columns))) for role, columns in texts]
    return F.array_compact(F.array(*made))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> tuple[Column, Column]:
    """The name of each record's layout and its turns, array<struct<role, text>>.

    A record that fills the fields of no layout, or of two at once, has a null
    layout and no turns. Null roles and texts of messages count as empty.
    """
    available, seen = _paths(records.schema), fingerprint(records.schema, layouts)
    name = F.lit(None).cast("string")
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        sets = [paths for paths in layout.path_sets() if set(paths) <= available]
        if sets:
            mine = seen.isin(*[F.xxhash64(F.lit("\n".join(paths))) for paths in sets])
            name, turns = F.when(mine, F.lit(layout.name)).otherwise(name), F.when(mine, _turns(layout, available)).otherwise(turns)
    return name, F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>"))


def formatted_chats(records: DataFrame, keep: list[str], layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Every record in the training format: the columns `keep`, layout, formatted, segments.

    `segments` holds the same text in parts, array<struct<text, learned>>; the
    loss counts on the learned ones, which are the texts of the assistant. A record
    without turns, or of an unknown layout, is an empty text without segments.
    Repeated records stay repeated, and an empty table gives an empty result.
    Columns that no layout names play no part.
    """
    name, turns = canonical_turns(records, layouts)

    def segments(turn: Column) -> Column:
        part = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
        head = F.concat(F.lit(START), escaped(turn["role"]), F.lit(MIDDLE))
        return F.array(
            part(head, F.lit(False)), part(escaped(turn["text"]), turn["role"] == LEARNED_ROLE), part(F.lit(END), F.lit(False))
        )

    parts = records.select(*[F.col(c) for c in keep], name.alias("layout"), F.flatten(F.transform(turns, segments)).alias("segments"))
    return parts.select(*keep, "layout", F.array_join("segments.text", "").alias("formatted"), "segments")


def parsed_turns(formatted: Column) -> Column:
    """Read the turns of a formatted text back, array<struct<role, text>>."""
    marked = F.split(formatted, START.replace("|", r"\|"))

    def read(turn: Column) -> Column:
        role, text = F.substring_index(turn, MIDDLE, 1), F.substring_index(turn, MIDDLE, -1)
        return _turn(unescaped(role), unescaped(F.substring_index(text, END, 1)))

    return F.transform(F.slice(marked, 2, F.greatest(F.size(marked) - 1, F.lit(0))), read)


def chat_digests(chats: DataFrame, keep: list[str]) -> DataFrame:
    """What formatted chats say when they are read back, to check an export against its source.

    Per chat: the columns `keep`, n_turns, turns_sha256 (of role, line feed, text,
    line feed for each turn), loss_chars and loss_sha256 (all learned text), formatted_chars.
    """
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescaped(s["text"]))
    read = chats.select(*keep, parsed_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        *keep,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def message_records(rows: DataFrame) -> DataFrame:
    """One record for each conversation of a table with a row for each turn: conv_id, messages.

    Rows are ordered by turn (null first), equal turns by role and text. Null roles and texts are empty.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text"))))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("messages"))
