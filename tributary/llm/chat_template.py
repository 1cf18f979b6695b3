"""Chat formatting with compiled templates.

A template is parsed into a syntax tree, constant parts are folded, and the rest becomes nested
Python closures; there is no ``eval``, and a template reaches nothing but the values it is given.

    {{ expression }}                        its value as text
    {% for turn in turns %} ... {% endfor %}
    {% if expression %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}   text that a model is trained to produce

Expressions: 'text', numbers, names, fields (``turn.role``), ``==  !=  and  or  not  +``,
parentheses, and the filters ``| escape``, ``| trim``, ``| upper``, ``| lower``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTROL = ("[INST]", "[/INST]", "<s>", "</s>")
# One turn: its role between the instruction marks, then its text up to the end mark.
TURNS_TEMPLATE = (
    "{% for turn in turns %}[INST]{{ turn.role | escape }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"
)

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(\d+)|(\w+)|(==|!=|[|.+()]))")
_ESCAPED = re.compile(r"\\(.)", re.S)

Scope = dict[str, Any]
Value = Callable[[Scope], Any]


class TemplateError(ValueError):
    """The template doesn't follow the grammar."""


class Output:
    """Rendered pieces, and the spans (in characters) inside generation markers."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class Node(NamedTuple):
    """A piece of syntax tree: its kind and its parts."""

    kind: str
    parts: tuple


def escaper(control: tuple[str, ...]) -> Callable[[str], str]:
    """Break every occurrence of a control string by a backslash after its first character."""
    pattern = re.compile("(?:(?=" + "|".join(map(re.escape, control)) + r").|\\)", re.S)
    return lambda text: pattern.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return text if "\\" not in text else _ESCAPED.sub(lambda m: m[1], text)


def _text(value: Any) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Recursive descent over one expression's tokens."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        source = source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unreadable expression: {source!r}")
            self.tokens.append(m)
            at = m.end()

    def _take(self, *wanted: str) -> str | None:
        if self.tokens and (self.tokens[0][4] or self.tokens[0][3]) in wanted:
            m = self.tokens.pop(0)
            return m[4] or m[3]
        return None

    def parse(self) -> Node:
        node = self._or()
        if self.tokens:
            raise TemplateError(f"unexpected text in {self.source!r}")
        return node

    def _or(self) -> Node:
        node = self._and()
        while self._take("or"):
            node = Node("or", (node, self._and()))
        return node

    def _and(self) -> Node:
        node = self._not()
        while self._take("and"):
            node = Node("and", (node, self._not()))
        return node

    def _not(self) -> Node:
        if self._take("not"):
            return Node("not", (self._not(),))
        node = self._sum()
        while sign := self._take("==", "!="):
            node = Node(sign, (node, self._sum()))
        return node

    def _sum(self) -> Node:
        node = self._filtered()
        while self._take("+"):
            node = Node("+", (node, self._filtered()))
        return node

    def _filtered(self) -> Node:
        node = self._atom()
        while self._take("|"):
            name = self.tokens.pop(0)[3] if self.tokens else None
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            node = Node("filter", (self.filters[name], node))
        return node

    def _atom(self) -> Node:
        if self._take("("):
            node = self._or()
            if not self._take(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return node
        if not self.tokens or self.tokens[0][4]:
            raise TemplateError(f"missing value in {self.source!r}")
        m = self.tokens.pop(0)
        if m[1] is not None:
            return Node("constant", (_ESCAPED.sub(lambda e: {"n": "\n", "t": "\t"}.get(e[1], e[1]), m[1][1:-1]),))
        if m[2] is not None:
            return Node("constant", (int(m[2]),))
        node = Node("name", (m[3],))
        while self._take("."):
            if not self.tokens or not self.tokens[0][3]:
                raise TemplateError(f"missing field in {self.source!r}")
            node = Node("field", (node, self.tokens.pop(0)[3]))
        return node


_OPERATIONS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: _text(a) + _text(b) if isinstance(a, str) or isinstance(b, str) else a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


def fold(node: Node) -> Node:
    """Replace operations on constants by their result, and join neighbouring constant text."""
    if node.kind == "filter":
        inner = fold(node.parts[1])
        return Node("constant", (node.parts[0](_text(inner.parts[0])),)) if inner.kind == "constant" else Node("filter", (node.parts[0], inner))
    if node.kind in _OPERATIONS:
        parts = tuple(map(fold, node.parts))
        if all(p.kind == "constant" for p in parts):
            return Node("constant", (_OPERATIONS[node.kind](*(p.parts[0] for p in parts)),))
        return Node(node.kind, parts)
    if node.kind == "write":
        return Node("write", (fold(node.parts[0]),))
    if node.kind == "block":
        out: list[Node] = []
        for part in map(fold, node.parts):
            own = part.parts if part.kind == "block" else (part,)
            for p in own:
                constant = p.kind == "write" and p.parts[0].kind == "constant"
                if constant and out and out[-1].kind == "write" and out[-1].parts[0].kind == "constant":
                    p = Node("write", (Node("constant", (_text(out.pop().parts[0].parts[0]) + _text(p.parts[0].parts[0]),)),))
                out.append(p)
        return Node("block", tuple(out))
    if node.kind == "if":
        test, then, other = map(fold, node.parts)
        return (then if test.parts[0] else other) if test.kind == "constant" else Node("if", (test, then, other))
    if node.kind == "for":
        return Node("for", (node.parts[0], fold(node.parts[1]), fold(node.parts[2])))
    if node.kind == "generation":
        return Node("generation", (fold(node.parts[0]),))
    return node


def parse(source: str, filters: dict[str, Callable[[str], str]]) -> Node:
    """The template's syntax tree."""
    pieces = [p for p in _TAG.split(source) if p]

    def expression(text: str) -> Node:
        return _Expression(text, filters).parse()

    def block(*ends: str) -> tuple[Node, str]:
        parts = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                parts.append(Node("write", (expression(piece[2:-2]),)))
                continue
            if not piece.startswith("{%"):
                parts.append(Node("write", (Node("constant", (piece,)),)))
                continue
            tag = piece[2:-2].strip()
            word, _, rest = tag.partition(" ")
            if word in ends:
                return Node("block", tuple(parts)), tag
            if word == "for" and (m := re.fullmatch(r"(\w+) in (.+)", rest, re.S)):
                parts.append(Node("for", (m[1], expression(m[2]), block("endfor")[0])))
            elif word == "if":
                parts.append(branches(rest))
            elif word == "generation":
                parts.append(Node("generation", (block("endgeneration")[0],)))
            else:
                raise TemplateError(f"unexpected tag {tag!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Node("block", tuple(parts)), ""

    def branches(test: str) -> Node:
        then, tag = block("elif", "else", "endif")
        other = Node("block", ())
        if tag.startswith("elif"):
            other = branches(tag[4:])
        elif tag == "else":
            other = block("endif")[0]
        return Node("if", (expression(test), then, other))

    return block()[0]


def _value(node: Node) -> Value:
    """Closure that computes an expression."""
    kind, parts = node
    if kind == "constant":
        return lambda scope, x=parts[0]: x
    if kind == "name":
        return lambda scope, name=parts[0]: scope.get(name)
    if kind == "field":
        of, name = _value(parts[0]), parts[1]
        return lambda scope: x.get(name) if isinstance(x := of(scope), dict) else None
    if kind == "filter":
        apply, of = parts[0], _value(parts[1])
        return lambda scope: apply(_text(of(scope)))
    values = tuple(map(_value, parts))
    if kind == "and":
        return lambda scope: values[0](scope) and values[1](scope)
    if kind == "or":
        return lambda scope: values[0](scope) or values[1](scope)
    return lambda scope, operation=_OPERATIONS[kind]: operation(*(v(scope) for v in values))


def _writer(node: Node) -> Callable[[Scope, Output], None]:
    """Closure that renders a statement."""
    kind, parts = node
    if kind == "write":
        if parts[0].kind == "constant":
            return lambda scope, out, text=_text(parts[0].parts[0]): out.write(text)
        return lambda scope, out, value=_value(parts[0]): out.write(_text(value(scope)))
    if kind == "block":
        writers = tuple(map(_writer, parts))

        def run_block(scope: Scope, out: Output) -> None:
            for write in writers:
                write(scope, out)

        return run_block
    if kind == "if":
        test, then, other = _value(parts[0]), _writer(parts[1]), _writer(parts[2])
        return lambda scope, out: then(scope, out) if test(scope) else other(scope, out)
    if kind == "generation":
        inner = _writer(parts[0])

        def run_generation(scope: Scope, out: Output) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))

        return run_generation
    name, items, body = parts[0], _value(parts[1]), _writer(parts[2])

    def run_loop(scope: Scope, out: Output) -> None:
        for item in items(scope) or ():
            body({**scope, name: item}, out)

    return run_loop


def compile_template(source: str, control: tuple[str, ...] = CONTROL) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from a conversation's turns to its text and the spans to train on."""
    filters = {"escape": escaper(control), "trim": str.strip, "upper": str.upper, "lower": str.lower}
    write = _writer(fold(parse(source, filters)))

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write({"turns": turns}, out)
        return "".join(out.pieces), out.spans

    return render


def format_conversations(rows: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): ``formatted`` and ``loss_spans``.

    Turns are put in order of ``turn`` (a null turn first), ties by role and text, and repeated rows
    are all kept; a null role or text is empty. A conversation is one row of the result, so all its
    turns meet in one task; longer than a row can be, it can't be formatted at all.
    """

    @F.arrow_udf("struct<formatted: string, loss_spans: array<struct<start: long, end: long>>>")
    def render(conversations: Iterator[pa.Array]) -> Iterator[pa.Array]:
        write = compile_template(template)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in conversations:
            done = [write(turns.as_py()) for turns in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([text for text, _ in done], pa.string()), pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done], pa.list_(span))],
                ["formatted", "loss_spans"],
            )

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", render("turns").alias("r")).select("conv_id", "r.*")


_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a text made with ``TURNS_TEMPLATE``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and read them back: turns, digests, and how much text is trained on."""

    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>")
    def report(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(formatted.to_pylist(), spans.to_pylist()):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in own)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append({
                "n_turns": len(turns), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text),
            })
        return pa.array(rows, pa.struct([
            ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())
        ]))

    done = format_conversations(conversations)
    return done.select("conv_id", report("formatted", "loss_spans").alias("r")).select("conv_id", "r.*")
