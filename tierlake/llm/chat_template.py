"""Chat formatting: a small template language compiled to Python closures.

A template is text with ``{{ expression }}``, ``{% for name in expression %}``,
``{% if expression %}``, ``{% elif expression %}``, ``{% else %}`` and
``{% generation %}`` around what a model is trained to produce; each block ends
with its ``{% end... %}`` tag.  Expressions know string, number, true and false
literals, names, ``item.field``, ``+``, comparisons, ``and``, ``or`` and ``not``
— and nothing else, so a template can neither call nor reach any Python object.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tierlake.llm.rows import arrow_fields, to_batch

#: Marks each turn's role and text; control strings inside them are escaped.
CHAT_TEMPLATE = (
    "{% for turn in turns %}<s>[INST]{{ turn.role }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}"
    "{% else %}{{ turn.text }}{% endif %}</s>{% endfor %}"
)
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

Piece = tuple[str, bool]  # text, and whether the model is trained on it
Scope = dict[str, object]


def escape(text: str) -> str:
    """``text`` without control strings: each gets one more backslash after its bracket."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


@dataclass(frozen=True)
class Value:
    """An expression; a constant one has no ``get``."""

    constant: object = None
    get: Callable[[Scope], object] | None = None

    def of(self, scope: Scope) -> object:
        return self.get(scope) if self.get else self.constant


@dataclass(frozen=True)
class Output:
    value: Value


@dataclass(frozen=True)
class Loop:
    name: str
    items: Value
    body: list


@dataclass(frozen=True)
class Choice:
    branches: list[tuple[Value, list]]


@dataclass(frozen=True)
class Generation:
    body: list


COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
               ast.Gt: operator.gt, ast.GtE: operator.ge}


def parse_expression(source: str, constants: Scope) -> Value:
    """The expression's value, computed now where it depends on constants only."""
    def combine(function: Callable, *parts: Value) -> Value:
        if all(part.get is None for part in parts):
            return Value(function(*(part.constant for part in parts)))
        return Value(get=lambda scope: function(*(part.of(scope) for part in parts)))

    def visit(node: ast.expr) -> Value:
        match node:
            case ast.Constant(value=str() | int() | float() as value):
                return Value(value)
            case ast.Name(id=name):
                if name in constants:
                    return Value(constants[name])
                return Value({"true": True, "false": False}[name]) if name in ("true", "false") \
                    else Value(get=itemgetter(name))
            case ast.Attribute(value=item, attr=field):
                return combine(itemgetter(field), visit(item))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return combine(operator.add, visit(left), visit(right))
            case ast.Compare(left=left, ops=[test], comparators=[right]) if type(test) in COMPARISONS:
                return combine(COMPARISONS[type(test)], visit(left), visit(right))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return combine(operator.not_, visit(operand))
            case ast.BoolOp(op=ast.And(), values=values):
                return combine(lambda *parts: all(parts), *map(visit, values))
            case ast.BoolOp(op=ast.Or(), values=values):
                return combine(lambda *parts: any(parts), *map(visit, values))
        raise ValueError(f"not allowed in a template: {source.strip()}")

    return visit(ast.parse(source.strip(), mode="eval").body)


TAG = re.compile(r"\{\{(.*?)\}\}|\{%\s*(\w+)\s*(.*?)\s*%\}", re.DOTALL)


def parse_template(source: str, constants: Scope | None = None) -> list:
    """The template's syntax tree, with constant parts folded.

    ``constants`` are names whose values are known now.  Neighbouring constant
    texts become one, and branches that can't be taken are left out.
    """
    known = constants or {}
    tokens: list[str | tuple[str, str]] = []
    at = 0
    for match in TAG.finditer(source):
        tokens += [source[at:match.start()],
                   ("output", match[1]) if match[2] is None else (match[2], match[3])]
        at = match.end()
    tokens = [token for token in (*tokens, source[at:]) if token != ""]
    tokens.reverse()

    def body(*ends: str) -> tuple[list, tuple[str, str]]:
        nodes: list = []

        def add(node) -> None:
            if isinstance(node, Output) and node.value.get is None:
                text = str(node.value.constant)
                if nodes and isinstance(nodes[-1], Output) and nodes[-1].value.get is None:
                    text = nodes.pop().value.constant + text
                nodes.append(Output(Value(text)))
            else:
                nodes.append(node)

        while tokens:
            token = tokens.pop()
            if isinstance(token, str):
                add(Output(Value(token)))
                continue
            kind, rest = token
            if kind in ends:
                return nodes, token
            if kind == "output":
                add(Output(parse_expression(rest, known)))
            elif kind == "generation":
                nodes.append(Generation(body("endgeneration")[0]))
            elif kind == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
                nodes.append(Loop(loop[1], parse_expression(loop[2], known), body("endfor")[0]))
            elif kind == "if":
                branches, ended = [], ("if", rest)
                while ended[0] != "endif":
                    test = Value(True) if ended[0] == "else" else parse_expression(ended[1], known)
                    inside, ended = body("elif", "else", "endif")
                    if test.get or test.constant:
                        branches.append((test, inside))
                sure = next((i for i, (test, _) in enumerate(branches) if not test.get), len(branches))
                if sure == 0 and branches:
                    for node in branches[0][1]:
                        add(node)
                elif branches:
                    nodes.append(Choice(branches[:sure + 1]))
            else:
                raise ValueError(f"unexpected tag in a template: {kind} {rest}")
        if ends:
            raise ValueError(f"a template ends before its {ends[-1]} tag")
        return nodes, ("", "")

    return body()[0]


Render = Callable[[Scope, bool], Iterator[Piece]]


def compile_nodes(nodes: list) -> Render:
    """A closure that yields the pieces of text of ``nodes`` one by one."""
    parts = [compile_node(node) for node in nodes]

    def render(scope: Scope, trained: bool) -> Iterator[Piece]:
        for part in parts:
            yield from part(scope, trained)
    return render


def compile_node(node) -> Render:
    match node:
        case Output(value=value):
            if value.get is None:
                return lambda scope, trained: ((value.constant, trained),)
            return lambda scope, trained: ((str(value.get(scope)), trained),)
        case Generation(body=nodes):
            inside = compile_nodes(nodes)
            return lambda scope, trained: inside(scope, True)
        case Loop(name=name, items=items, body=nodes):
            inside = compile_nodes(nodes)

            def repeat(scope: Scope, trained: bool) -> Iterator[Piece]:
                for item in items.of(scope):
                    yield from inside(scope | {name: item}, trained)
            return repeat
        case Choice(branches=branches):
            compiled = [(test, compile_nodes(nodes)) for test, nodes in branches]

            def choose(scope: Scope, trained: bool) -> Iterator[Piece]:
                for test, inside in compiled:
                    if test.of(scope):
                        yield from inside(scope, trained)
                        return
            return choose
    raise TypeError(node)


def compile_template(source: str, constants: Scope | None = None) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from a conversation's turns to its formatted text, piece by piece.

    Turns may come from an iterator: each is read when its text is needed.
    """
    render = compile_nodes(parse_template(source, constants))
    return lambda turns: render({"turns": turns}, False)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Each conversation's id and its turns, from rows in the order of ``_in_order``."""
    rows = (tuple(column[i].as_py() for column in batch.columns)
            for batch in batches for i in range(batch.num_rows))
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        yield conv_id, ({"role": escape(role or ""), "text": escape(text or "")} for _, _, role, text in turns)


def _in_order(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", "turn", "role", "text").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One formatted ``text`` per conversation, with the ``loss`` spans (start, end) in it.

    Turns are ordered by ``turn``; turns of the same number by role and text,
    NULL first, and repeated rows stay.  A NULL role or text is empty, and rows
    without ``conv_id`` form one conversation.  An empty table gives no rows.
    """
    schema = "conv_id long, text string, loss array<struct<start: long, end: long>>"
    fields = arrow_fields(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for conv_id, turns in _conversations(batches):
            parts, loss, at = [], [], 0
            for text, trained in render(turns):
                if trained:
                    loss.append({"start": at, "end": at + len(text)})
                parts.append(text)
                at += len(text)
            yield to_batch([(conv_id, "".join(parts), loss)], fields)

    return _in_order(conversations).mapInArrow(run, schema)


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Turns and training text of each formatted conversation, as digests of what reads back from it.

    The formatted text is read as it is produced, turn by turn, so that a
    conversation of any length takes the memory of its longest turn.  Rows are
    treated as by ``format_conversations``.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    fields = arrow_fields(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(CHAT_TEMPLATE)
        out = []
        for conv_id, turns in _conversations(batches):
            read, trained_on = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            unread = ""
            for text, trained in render(turns):
                formatted_chars += len(text)
                unread += text
                if trained:
                    plain = unescape(text)
                    loss_chars += len(plain)
                    trained_on.update(plain.encode())
                elif turn := TURN.match(unread):
                    n_turns += 1
                    read.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                    unread = unread[turn.end():]
            if unread:
                raise ValueError(f"conversation {conv_id} doesn't read back")
            out.append((conv_id, n_turns, read.hexdigest(), loss_chars, trained_on.hexdigest(), formatted_chars))
            if len(out) == 1000:
                yield to_batch(out, fields)
                out = []
        if out:
            yield to_batch(out, fields)

    return _in_order(conversations).mapInArrow(run, schema)
