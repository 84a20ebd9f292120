r"""Chat records of any known layout as one training text with a loss mask.

Data sets store conversations as prompts with answers, as instructions or as
lists of messages. A record's fingerprint, a hash of its nested field paths,
selects the declared layout that says where its turns are. Fields that no layout
uses, such as an id, don't count. The turns are then
written in one template:

    <s>[INST]role[/INST]text</s>

Control strings inside a role or text get a backslash after their first
character, one more than they had, so ``[INST]`` becomes ``[\INST]``. Taking one
off again restores the text, and no text can be mistaken for a control string.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from hashlib import sha256
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

Turn = tuple[str, str]

CONTROL = re.compile(r"<s>|</s>|\[INST\]|\[/INST\]")
PLAIN = re.compile(r"(<)(\\*/?s>)|(\[)(\\*/?INST\])")
ESCAPED = re.compile(r"(<)\\(\\*/?s>)|(\[)\\(\\*/?INST\])")


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``fields`` lists (role, path) for records with one field a turn. Otherwise
    ``turns`` names a list whose items hold ``role`` and ``text``, and
    ``roles`` renames roles.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> set[str]:
        if self.fields:
            return {path for _, path in self.fields}
        return {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}

    def read(self, record: dict[str, Any]) -> list[Turn]:
        if self.fields:
            return [(role, as_text(record[path])) for role, path in self.fields]
        names = dict(self.roles)
        turns = ((as_text(t.get(self.role)), as_text(t.get(self.text))) for t in record[self.turns])
        return [(names.get(role, role), text) for role, text in turns]


LAYOUTS = [
    Layout("messages", turns="messages", role="role", text="content"),
    Layout(
        "exchange",
        turns="conversations",
        role="from",
        text="value",
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
    Layout("prompt", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(
        "system_prompt",
        fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")),
    ),
    Layout("instruction", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(
        "instruction_input",
        fields=(("system", "instruction"), ("user", "input"), ("assistant", "output")),
    ),
]


def as_text(value: Any) -> str:
    """A field's text: null is empty, and anything but a string is written as JSON."""
    if value is None:
        return ""
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


# Fields that layouts use, and those that lead to them.
USED = {
    path[: m.start()] for layout in LAYOUTS for path in layout.paths for m in re.finditer(r"\[\]|\.|$", path)
}


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all leaves that layouts use, such as ``messages[].role``; positions in lists don't count.

    An object without any such field is a leaf whose path ends in a dot.
    """
    if isinstance(value, dict) and value:
        fields = {f"{path}.{k}".lstrip("."): v for k, v in value.items()}
        used = [field_paths(v, p) for p, v in fields.items() if p in USED]
        return set().union(*used) if used else {f"{path}."}
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"))


KNOWN = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def escape(text: str) -> str:
    return PLAIN.sub(lambda m: f"{m[1] or m[3]}\\{m[2] or m[4]}", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: f"{m[1] or m[3]}{m[2] or m[4]}", text)


def write_turns(turns: list[Turn], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The template's text, and the [start, stop) spans of texts that the loss counts."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"<s>[INST]{escape(role)}[/INST]", escape(text)
        if role == learned:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}</s>")
        at += len(parts[-1])
    return "".join(parts), loss


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that ``write_turns`` made."""
    pieces = CONTROL.split(formatted)
    return [(unescape(r), unescape(t)) for r, t in zip(pieces[2::4], pieces[3::4], strict=True)]


def read_loss(formatted: str, loss: list[tuple[int, int]]) -> str:
    """All text under the loss mask, unescaped."""
    return "".join(unescape(formatted[start:stop]) for start, stop in loss)


SPAN = StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())])
CHAT = StructType(
    [
        StructField("layout", StringType()),
        StructField("formatted", StringType()),
        StructField("loss", ArrayType(SPAN)),
    ]
)


def format_record(record: str | None) -> dict[str, Any]:
    """One JSON record in the template; all null if it is no JSON or of no known layout."""
    try:
        value = json.loads(record or "")
    except ValueError:
        value = None
    layout = KNOWN.get(fingerprint(field_paths(value)))
    if layout is None:
        return {"layout": None, "formatted": None, "loss": None}
    formatted, loss = write_turns(layout.read(value))
    spans = [{"start": start, "stop": stop} for start, stop in loss]
    return {"layout": layout.name, "formatted": formatted, "loss": spans}


@F.arrow_udf(CHAT)
def _formatted(records: pa.Array) -> pa.Array:
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    kind = pa.struct([("layout", pa.string()), ("formatted", pa.string()), ("loss", pa.list_(span))])
    return pa.array([format_record(r.as_py()) for r in records], kind)


def format_chats(records: DataFrame) -> DataFrame:
    """``conv_id``, ``layout``, ``formatted`` text and ``loss`` spans of every record.

    ``records`` has ``conv_id`` and ``record``, a JSON string. Null fields read
    as empty texts. Records without a known layout keep their row, with nulls.
    """
    return records.select("conv_id", _formatted.asNondeterministic()("record").alias("c")).select(
        "conv_id", "c.*"
    )


DIGEST = StructType(
    [
        StructField("n_turns", LongType()),
        StructField("turns_sha256", StringType()),
        StructField("loss_chars", LongType()),
        StructField("loss_sha256", StringType()),
    ]
)


def digest_chat(formatted: str | None, loss: list[tuple[int, int]]) -> tuple[int, str, int, str]:
    """Turns and learned text, read back from the formatted text, as counts and hashes."""
    turns = read_turns(formatted or "")
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    learned = read_loss(formatted or "", loss)
    hashes = (sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in (whole, learned))
    return len(turns), next(hashes), len(learned), next(hashes)


@F.arrow_udf(DIGEST)
def _digested(formatted: pa.Array, loss: pa.Array) -> pa.Array:
    found = [
        digest_chat(text.as_py(), [(s["start"], s["stop"]) for s in spans.as_py() or ()])
        for text, spans in zip(formatted, loss, strict=True)
    ]
    columns = list(zip(*found, strict=True)) or [()] * 4
    types = (pa.int64(), pa.string(), pa.int64(), pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], DIGEST.names
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """What the formatted records say when read back, to compare them with their source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break for each turn), ``loss_chars`` and ``loss_sha256`` (of all
    text under the loss mask), ``formatted_chars`` and ``layout``.
    """
    chats = format_chats(records)
    digest = _digested.asNondeterministic()("formatted", "loss").alias("d")
    rows = chats.select("conv_id", "layout", F.length("formatted").alias("chars"), digest)
    chars = F.coalesce("chars", F.lit(0)).cast("bigint").alias("formatted_chars")
    return rows.select("conv_id", "d.*", chars, "layout")
