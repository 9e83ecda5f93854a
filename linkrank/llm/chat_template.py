"""A small template language for conversations, compiled to Python closures.

``{{ expression }}`` prints a value; ``{% for x in list %}``, ``{% if %}`` with
``{% elif %}`` and ``{% else %}``, and ``{% generation %}`` (text the model is to
learn) are blocks closed by ``{% endfor %}`` and so on.  Expressions have names,
strings, whole numbers, ``value.key``, ``==``, ``!=``, ``not``, ``and``, ``or``,
``+``, parentheses and ``value|filter``.

Templates are sandboxed: ``value.key`` reads dictionary keys only, and the only
functions are the filters given to :func:`compile_template`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_WORDS = re.compile(r"\s*(?:(\d+)|('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z_]\w*)|(==|!=|[+|.()]))")
_ESCAPES = {"n": "\n", "t": "\t"}

Node = tuple
Filters = dict[str, Callable[[Any], Any]]


class TemplateError(ValueError):
    """A template that cannot be parsed."""


def _words(source: str) -> list[tuple[str, Any]]:
    out, at = [], 0
    while source[at:].strip():
        match = _WORDS.match(source, at)
        if not match:
            raise TemplateError(f"cannot read {source[at:].strip()!r}")
        number, text, name, sign = match.groups()
        if number is not None:
            out.append(("value", int(number)))
        elif text is not None:
            out.append(("value", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL)))
        else:
            out.append(("sign" if sign or name in ("and", "or", "not") else "name", sign or name))
        at = match.end()
    return [*out, ("end", None)]


class _Expression:
    """Parses one expression, by descending from ``or`` to single values."""

    def __init__(self, source: str) -> None:
        self.words, self.at = _words(source), 0

    def take(self, *signs: str) -> str | None:
        kind, value = self.words[self.at]
        if kind == "sign" and value in signs:
            self.at += 1
            return value
        return None

    def whole(self) -> Node:
        node = self.chain(0)
        if self.words[self.at][0] != "end":
            raise TemplateError(f"unexpected {self.words[self.at][1]!r}")
        return node

    def chain(self, level: int) -> Node:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self.single()
        if level == 2 and self.take("not"):
            return ("not", self.chain(2))
        node = self.chain(level + 1)
        while sign := self.take(*levels[level]):
            node = (sign, node, self.chain(level + 1))
        return node

    def single(self) -> Node:
        kind, value = self.words[self.at]
        if self.take("("):
            node = self.chain(0)
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
        elif kind in ("value", "name"):
            self.at += 1
            node = (kind, value)
        else:
            raise TemplateError(f"a value is missing before {value!r}")
        while sign := self.take(".", "|"):
            kind, value = self.words[self.at]
            if kind != "name":
                raise TemplateError(f"a name is missing after {sign!r}")
            self.at += 1
            node = ("key" if sign == "." else "filter", node, value)
        return node


def parse(source: str) -> Node:
    """The syntax tree of a template: nested tuples, each led by its kind."""
    root: list[Node] = []
    open_blocks: list[tuple[str, list[Node], Any]] = [("", root, None)]
    at = 0
    for match in _TAGS.finditer(source):
        body = open_blocks[-1][1]
        if match.start() > at:
            body.append(("print", ("value", source[at : match.start()])))
        at = match.end()
        if match[1] is not None:
            body.append(("print", _Expression(match[1]).whole()))
            continue
        word, _, rest = match[2].strip().partition(" ")
        kind, _, state = open_blocks[-1]
        if word == "for":
            parts = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)
            if not parts:
                raise TemplateError(f"cannot read {match[0]!r}")
            open_blocks.append(("for", [], (parts[1], _Expression(parts[2]).whole())))
        elif word == "if":
            open_blocks.append(("if", [], [(_Expression(rest).whole(), None)]))
        elif word == "generation":
            open_blocks.append(("generation", [], None))
        elif word in ("elif", "else") and kind == "if":
            state[-1] = (state[-1][0], body)
            state.append((_Expression(rest).whole() if word == "elif" else ("value", True), None))
            open_blocks[-1] = ("if", [], state)
        elif kind and word == f"end{kind}":
            open_blocks.pop()
            if kind == "if":
                state[-1] = (state[-1][0], body)
                node = ("if", tuple((test, ("all", *nodes)) for test, nodes in state))
            else:
                node = (kind, *(state or ()), ("all", *body))
            open_blocks[-1][1].append(node)
        else:
            raise TemplateError(f"{match[0]!r} has no place here")
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1][0]!r} is not closed")
    if source[at:]:
        root.append(("print", ("value", source[at:])))
    return ("all", *root)


_SIGNS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def fold(node: Node, filters: Filters) -> Node:
    """``node`` with everything computed that does not depend on the conversation."""
    kind = node[0]
    if kind in ("value", "name"):
        return node
    if kind == "key":
        return ("key", fold(node[1], filters), node[2])
    if kind == "filter":
        inner = fold(node[1], filters)
        if node[2] not in filters:
            raise TemplateError(f"there is no filter {node[2]!r}")
        return ("value", filters[node[2]](inner[1])) if inner[0] == "value" else ("filter", inner, node[2])
    if kind == "not":
        inner = fold(node[1], filters)
        return ("value", not inner[1]) if inner[0] == "value" else ("not", inner)
    if kind in _SIGNS:
        a, b = fold(node[1], filters), fold(node[2], filters)
        return ("value", _SIGNS[kind](a[1], b[1])) if a[0] == b[0] == "value" else (kind, a, b)
    if kind == "print":
        return ("print", fold(node[1], filters))
    if kind == "for":
        return ("for", node[1], fold(node[2], filters), fold(node[3], filters))
    if kind == "generation":
        return ("generation", fold(node[1], filters))
    if kind == "if":
        branches = []
        for test, body in node[1]:
            test = fold(test, filters)
            if test[0] != "value" or test[1]:
                branches.append((test, fold(body, filters)))
            if test[0] == "value" and test[1]:
                break
        if branches and branches[0][0][0] == "value":
            return branches[0][1]
        return ("if", tuple(branches))
    parts: list[Node] = []
    for part in (fold(p, filters) for p in node[1:]):
        for one in part[1:] if part[0] == "all" else (part,):
            texts = [p[1] for p in (*parts[-1:], one) if p[0] == "print" and p[1][0] == "value"]
            if parts and len(texts) == 2:
                parts[-1] = ("print", ("value", str(texts[0][1]) + str(texts[1][1])))
            else:
                parts.append(one)
    return ("all", *parts)


class _Output:
    """Printed parts, their total length in code points, and the spans to learn."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []


def _value(node: Node, filters: Filters) -> Callable[[dict], Any]:
    kind = node[0]
    if kind == "value":
        return lambda names: node[1]
    if kind == "name":
        return lambda names: names.get(node[1])
    inner = _value(node[1], filters)
    if kind == "key":
        return lambda names: value.get(node[2]) if isinstance(value := inner(names), dict) else None
    if kind == "filter":
        apply = filters[node[2]]
        return lambda names: apply(inner(names))
    if kind == "not":
        return lambda names: not inner(names)
    other = _value(node[2], filters)
    if kind == "and":
        return lambda names: inner(names) and other(names)
    if kind == "or":
        return lambda names: inner(names) or other(names)
    sign = _SIGNS[kind]
    return lambda names: sign(inner(names), other(names))


def _writer(node: Node, filters: Filters) -> Callable[[dict, _Output], None]:
    kind = node[0]
    if kind == "print":
        value = _value(node[1], filters)

        def write(names: dict, out: _Output) -> None:
            printed = value(names)
            text = "" if printed is None else str(printed)
            out.parts.append(text)
            out.length += len(text)

    elif kind == "for":
        items, body, name = _value(node[2], filters), _writer(node[3], filters), node[1]

        def write(names: dict, out: _Output) -> None:
            for item in items(names) or ():
                body({**names, name: item}, out)

    elif kind == "if":
        branches = [(_value(test, filters), _writer(body, filters)) for test, body in node[1]]

        def write(names: dict, out: _Output) -> None:
            for test, body in branches:
                if test(names):
                    return body(names, out)

    elif kind == "generation":
        inner = _writer(node[1], filters)

        def write(names: dict, out: _Output) -> None:
            start = out.length
            inner(names, out)
            out.spans.append((start, out.length))

    else:
        writers = [_writer(part, filters) for part in node[1:]]

        def write(names: dict, out: _Output) -> None:
            for writer in writers:
                writer(names, out)

    return write


def compile_template(source: str, filters: Filters | None = None) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function that renders a dictionary of names.

    It returns the text and the ``(start, end)`` code point spans of its
    generation blocks.
    """
    filters = filters or {}
    write = _writer(fold(parse(source), filters), filters)

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(names, out)
        return "".join(out.parts), out.spans

    return render
