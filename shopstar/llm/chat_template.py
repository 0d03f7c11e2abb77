"""A small sandboxed template language for chat formats, compiled to Python closures.

Syntax: `{{ expression }}`, `{% for name in expression %}`, `{% if %}`,
`{% elif %}`, `{% else %}` and `{% generation %}` around text that a model
learns to produce, each closed by its `end` tag. Expressions are literals,
names, fields of mappings (`turn.text`), `+`, comparisons, `and`, `or`, `not`
and filters (`turn.text | escape`). Nothing else parses, so a template can
neither call nor reach any Python object beyond the values it is given.

A template is parsed into a tree, constant parts are folded, and each node
becomes a generator closure. Loops draw from their iterable lazily, so a
conversation streams through its template turn by turn.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}

Env = dict[str, Any]
Piece = tuple[str, bool]
"""Text, and whether it lies inside a generation block."""
Render = Callable[[Env, bool], Iterator[Piece]]


class TemplateError(ValueError):
    """The template is malformed or uses something the sandbox does not offer."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Op:
    """A computed expression: `function` applied to the values of `parts`."""

    function: Callable[..., Any]
    parts: tuple[Const | Op | Name, ...]


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Show:
    expression: Const | Op | Name


@dataclass(frozen=True)
class Loop:
    name: str
    items: Const | Op | Name
    body: tuple


@dataclass(frozen=True)
class Branch:
    test: Const | Op | Name
    body: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def parse_expression(source: str, filters: Mapping[str, Callable[[str], str]]) -> Const | Op | Name:
    """Parse an expression and fold every part whose operands are constant."""
    try:
        tree = ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"bad expression: {source.strip()!r}") from error

    def fold(function: Callable[..., Any], *parts: Const | Op | Name) -> Const | Op:
        if all(isinstance(p, Const) for p in parts):
            return Const(function(*(p.value for p in parts)))
        return Op(function, parts)

    def convert(node: ast.AST) -> Const | Op | Name:
        match node:
            case ast.Constant(value=str() | int() | None as value):
                return Const(value)
            case ast.Name(id=name):
                return Name(name)
            case ast.Attribute(value=value, attr=field):
                return fold(lambda item: field_of(item, field), convert(value))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
                return fold(filters[name], convert(left))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return fold(operator.add, convert(left), convert(right))
            case ast.Compare(left=left, ops=[comparison], comparators=[right]) if type(comparison) in COMPARISONS:
                return fold(COMPARISONS[type(comparison)], convert(left), convert(right))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return fold(operator.not_, convert(operand))
            case ast.BoolOp(op=op, values=values):
                every = all if isinstance(op, ast.And) else any
                return fold(lambda *found: every(found), *map(convert, values))
        raise TemplateError(f"not allowed in a template: {source.strip()!r}")

    return convert(tree)


def field_of(item: Any, field: str) -> Any:
    if not isinstance(item, Mapping):
        raise TemplateError(f"only mappings have fields, so {field!r} can't be read")
    return item.get(field)


def parse(source: str, filters: Mapping[str, Callable[[str], str]]) -> tuple:
    """The template's syntax tree: a tuple of nodes, with adjacent constant text joined."""
    tokens: list[tuple[str, str]] = []
    at = 0
    for tag in TAG.finditer(source):
        tokens += [("text", source[at : tag.start()]), ("show", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    tokens += [("text", source[at:]), ("tag", "")]
    position = 0

    def block(*ends: str) -> tuple[tuple, str]:
        """Nodes up to a tag that starts with one of `ends`, and that tag."""
        nonlocal position
        nodes: list = []
        while position < len(tokens):
            kind, body = tokens[position]
            position += 1
            word, _, rest = body.partition(" ") if kind == "tag" else ("", "", "")
            if kind == "text":
                nodes.append(Show(Const(body)))
            elif kind == "show":
                nodes.append(Show(parse_expression(body, filters)))
            elif word in ends:
                return join_text(nodes), body
            elif word == "for" and (loop := re.fullmatch(r"(\w+) in (.+)", rest, re.DOTALL)):
                nodes.append(Loop(loop[1], parse_expression(loop[2], filters), block("endfor")[0]))
            elif word == "if":
                nodes += branch(rest)
            elif word == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag: {body!r}")
        raise TemplateError(f"missing one of the tags {ends}")

    def branch(test: str) -> tuple:
        """The nodes of an if; a constant test leaves only the branch it takes."""
        condition = parse_expression(test, filters)
        body, end = block("elif", "else", "endif")
        other: tuple = ()
        if end.startswith("elif"):
            other = branch(end.partition(" ")[2])
        elif end == "else":
            other = block("endif")[0]
        if isinstance(condition, Const):
            return body if condition.value else other
        return (Branch(condition, body, other),)

    return block("")[0]


def join_text(nodes: list) -> tuple:
    joined: list = []
    for node in nodes:
        constant = isinstance(node, Show) and isinstance(node.expression, Const)
        if constant and joined and isinstance(joined[-1], Show) and isinstance(joined[-1].expression, Const):
            joined[-1] = Show(Const(shown(joined[-1].expression.value) + shown(node.expression.value)))
        elif not constant or shown(node.expression.value):
            joined.append(node)
    return tuple(joined)


def shown(value: Any) -> str:
    return "" if value is None else str(value)


def evaluator(node: Const | Op | Name) -> Callable[[Env], Any]:
    if isinstance(node, Const):
        return lambda env, value=node.value: value
    if isinstance(node, Name):
        return lambda env, name=node.name: env.get(name)
    parts = [evaluator(p) for p in node.parts]
    if len(parts) == 1:
        return lambda env, function=node.function, part=parts[0]: function(part(env))
    return lambda env, function=node.function: function(*(part(env) for part in parts))


def closure(nodes: tuple) -> Render:
    """One generator closure for a sequence of nodes."""
    steps = [step(node) for node in nodes]

    def render(env: Env, learned: bool) -> Iterator[Piece]:
        for each in steps:
            yield from each(env, learned)

    return render


def step(node: Show | Loop | Branch | Generation) -> Render:
    if isinstance(node, Generation):
        inner = closure(node.body)
        return lambda env, learned: inner(env, True)
    if isinstance(node, Show):
        value = evaluator(node.expression)
        return lambda env, learned: iter(((shown(value(env)), learned),))
    if isinstance(node, Branch):
        test, body, other = evaluator(node.test), closure(node.body), closure(node.other)
        return lambda env, learned: (body if test(env) else other)(env, learned)
    items, body = evaluator(node.items), closure(node.body)

    def loop(env: Env, learned: bool) -> Iterator[Piece]:
        for item in items(env) or ():
            yield from body({**env, node.name: item}, learned)

    return loop


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> Callable[..., Iterator[Piece]]:
    """Compile a template to a function of its variables that yields text pieces with their generation mark."""
    render = closure(parse(source, filters or {}))
    return lambda **variables: render(variables, False)
