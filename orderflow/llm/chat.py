"""Chat formatting: a small template language, compiled to Python closures, and the way back from its output.

Templates hold text, ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}``/``{% else %}`` and ``{% generation %}``,
whose content is what a model is trained to say. Expressions know names and their fields, strings, ``+``, ``==``,
``!=``, ``not``, ``and``, ``or`` and filters; there are no calls, so a template can do nothing but write text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
    "{% if add_generation_prompt %}<|im_start|>assistant\n{% endif %}"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    r"""Break up what looks like a control string: ``<|`` becomes ``<\|``, and ``<\|`` one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "line": lambda text: escape(text).replace("\n", "<|newline|>"),
    "trim": str.strip,
}


class Const(NamedTuple):
    value: Any


class Name(NamedTuple):
    path: tuple[str, ...]


class Apply(NamedTuple):
    """An operator or filter on its arguments."""

    name: str
    args: tuple


class Write(NamedTuple):
    value: Any


class Block(NamedTuple):
    parts: tuple


class If(NamedTuple):
    test: Any
    then: Block
    otherwise: Block


class For(NamedTuple):
    name: str
    items: Any
    body: Block


class Generation(NamedTuple):
    body: Block


OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, **FILTERS,
}
# From the loosest to the tightest.
LEVELS = (("or",), ("and",), ("==", "!="), ("+",))
LEXEMES = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_][\w.]*)|(==|!=|[+|()]))")


class _Expression:
    """A recursive parser of one expression."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.strip()
        while at < len(source):
            if not (found := LEXEMES.match(source, at)):
                raise ValueError(f"cannot read {source[at:]!r}")
            self.words.append(found[0].strip())
            at = found.end()
        self.tree = self.level(0)
        if self.words:
            raise ValueError(f"unexpected {self.words[0]!r} in {source!r}")

    def take(self, *wanted: str) -> str | None:
        return self.words.pop(0) if self.words and (not wanted or self.words[0] in wanted) else None

    def level(self, n: int):
        if n == len(LEVELS):
            return self.filtered()
        left = self.level(n + 1)
        while operator := self.take(*LEVELS[n]):
            left = Apply(operator, (left, self.level(n + 1)))
        return left

    def filtered(self):
        if self.take("not"):
            return Apply("not", (self.filtered(),))
        value = self.atom()
        while self.take("|"):
            if (name := self.take()) not in FILTERS:
                raise ValueError(f"unknown filter {name!r}")
            value = Apply(name, (value,))
        return value

    def atom(self):
        word = self.take()
        if word == "(":
            inner = self.level(0)
            if not self.take(")"):
                raise ValueError("missing )")
            return inner
        if not word or not re.match(r"['\"A-Za-z_]", word):
            raise ValueError(f"expected a value, found {word!r}")
        return Const(word[1:-1]) if word[0] in "'\"" else Name(tuple(word.split(".")))


def parse(template: str) -> Block:
    """The syntax tree of a template."""
    pieces = re.split(r"({{.*?}}|{%.*?%})", template, flags=re.S)

    def block(*ends: str) -> tuple[Block, str]:
        parts = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                parts.append(Write(_Expression(piece[2:-2]).tree))
            elif not piece.startswith("{%"):
                parts.append(Write(Const(piece)))
            elif (tag := piece[2:-2].strip()) in ends:
                return Block(tuple(parts)), tag
            elif tag.startswith("if "):
                then, end = block("else", "endif")
                parts.append(If(_Expression(tag[3:]).tree, then, block("endif")[0] if end == "else" else Block(())))
            elif loop := re.fullmatch(r"for (\w+) in (.+)", tag):
                parts.append(For(loop[1], _Expression(loop[2]).tree, block("endfor")[0]))
            elif tag == "generation":
                parts.append(Generation(block("endgeneration")[0]))
            else:
                raise ValueError(f"unexpected tag {tag!r}")
        if ends:
            raise ValueError(f"missing {' or '.join(ends)}")
        return Block(tuple(parts)), ""

    return block()[0]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(node, known: dict[str, Any]):
    """The tree with everything worked out that follows from constants and the names in ``known``."""
    match node:
        case Name((name,)) if name in known:
            return Const(known[name])
        case Apply(name, args):
            args = tuple(fold(a, known) for a in args)
            ready = all(isinstance(a, Const) for a in args)
            return Const(OPERATORS[name](*[a.value for a in args])) if ready else Apply(name, args)
        case Write(value):
            value = fold(value, known)
            return Write(Const(_text(value.value)) if isinstance(value, Const) else value)
        case If(test, then, otherwise):
            test = fold(test, known)
            if isinstance(test, Const):
                return fold(then if test.value else otherwise, known)
            return If(test, fold(then, known), fold(otherwise, known))
        case For(name, items, body):
            inner = {k: v for k, v in known.items() if k != name}
            return For(name, fold(items, known), fold(body, inner))
        case Generation(body):
            return Generation(fold(body, known))
        case Block(parts):
            out: list = []
            for part in parts:
                part = fold(part, known)
                for p in part.parts if isinstance(part, Block) else (part,):
                    match out[-1:], p:
                        case [Write(Const(a))], Write(Const(b)):
                            out[-1] = Write(Const(f"{a}{b}"))
                        case _:
                            out.append(p)
            return Block(tuple(p for p in out if p != Write(Const(""))))
    return node


class Output:
    """Text as it is written, with the spans (code points, end exclusive) that a model is to generate."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value(node) -> Callable[[dict], Any]:
    match node:
        case Const(value):
            return lambda scope: value
        case Name((name, *fields)):
            def look_up(scope: dict):
                found = scope.get(name)
                for field in fields:
                    found = found.get(field) if isinstance(found, dict) else None
                return found
            return look_up
        case Apply(name, args):
            function, values = OPERATORS[name], [_value(a) for a in args]
            return lambda scope: function(*[v(scope) for v in values])
    raise TypeError(node)


def _writer(node) -> Callable[[dict, Output], None]:
    match node:
        case Write(Const(value)):
            return lambda scope, out: out.write(value)
        case Write(value):
            get = _value(value)
            return lambda scope, out: out.write(_text(get(scope)))
        case Block(parts):
            writers = [_writer(p) for p in parts]

            def write_all(scope: dict, out: Output) -> None:
                for write in writers:
                    write(scope, out)
            return write_all
        case If(test, then, otherwise):
            holds, yes, no = _value(test), _writer(then), _writer(otherwise)
            return lambda scope, out: (yes if holds(scope) else no)(scope, out)
        case For(name, items, body):
            get, write = _value(items), _writer(body)

            def repeat(scope: dict, out: Output) -> None:
                for item in get(scope) or ():
                    write({**scope, name: item}, out)
            return repeat
        case Generation(body):
            write = _writer(body)

            def mark(scope: dict, out: Output) -> None:
                start = out.length
                write(scope, out)
                out.spans.append((start, out.length))
            return mark
    raise TypeError(node)


def compile_template(template: str, **known: Any) -> Callable[[list[dict]], Output]:
    """A function that renders messages; names in ``known`` are constants of the template."""
    write = _writer(fold(parse(template), known))

    def render(messages: list[dict]) -> Output:
        out = Output()
        write({"messages": messages}, out)
        return out

    return render


def formatted_conversations(turns: DataFrame, template: str = TEMPLATE,
                            add_generation_prompt: bool = False) -> DataFrame:
    """``conv_id``, ``formatted`` text and ``loss_spans`` for every conversation in ``turns``.

    Messages come by ``turn``, then role and text, nulls first; repeated rows are messages of their own. Null roles and
    texts are read as empty. Rows with a null conv_id form one conversation. A conversation is one text, so its
    rows meet in one task. An empty table has no conversations.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    empty = F.lit("")
    message = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renderer = compile_template(template, add_generation_prompt=add_generation_prompt)
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            outputs = [renderer(messages.as_py()) for messages in batch.column("messages")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(["".join(o.parts) for o in outputs], pa.string()),
                 pa.array([[{"start": s, "end": e} for s, e in o.spans] for o in outputs], spans)],
                ["conv_id", "formatted", "loss_spans"])

    return grouped.mapInArrow(
        render, f"conv_id {key}, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, the ``turns`` (role, text) and the ``loss_text`` that formatted conversations hold."""
    key = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            spans = batch.column("loss_spans").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"),
                 pa.array([[{"role": unescape(role.replace("<|newline|>", "\n")), "text": unescape(text)}
                            for role, text in TURN.findall(t)] for t in texts], turns),
                 pa.array(["".join(unescape(t[s["start"]:s["end"]]) for s in own) for t, own in zip(texts, spans)],
                          pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["conv_id", "turns", "loss_text", "formatted_chars"])

    return formatted.mapInArrow(
        read, f"conv_id {key}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")


def format_report(turns: DataFrame) -> DataFrame:
    """Format conversations and report, from the formatted text alone, the turns and the trained text it holds."""
    back = read_back(formatted_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
