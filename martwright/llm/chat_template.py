"""A small template language for chat formats, compiled to Python closures.

Templates hold text, ``{{ expression }}`` and the statements ``for``, ``if`` /
``elif`` / ``else``, ``set`` and ``generation``, each closed by its ``end...``.
``generation`` marks the text that a model is to learn. ``{%-`` and ``-%}``
strip white space before and after. Expressions have strings, integers, names,
``a.b``, ``a['b']``, ``a[0]`` and ``a[1:]``, ``+``, ``%``, ``==``, ``!=``,
``in``, ``is defined``, ``and``, ``or``, ``not``, parentheses and filters
(``value | escape``). Inside ``for``, ``loop.first``, ``loop.last`` and
``loop.index0`` are known. A value that isn't there is empty text.

Templates can't reach Python: values are looked up only in dictionaries and
lists, and only the filters that the caller passes can be called.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

Node = tuple
Pieces = Iterator[tuple[str, bool]]

_TAG = re.compile(r"\{%-?\s*(?P<statement>.*?)\s*-?%\}|\{\{-?\s*(?P<value>.*?)\s*-?\}\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<int>-?\d+)|(?P<name>\w+)|(?P<sign>==|!=|[+%.:\[\]()|]))""")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_CONSTANTS = {"true": True, "false": False, "none": None}


def _within(value: Any, container: Any) -> bool:
    if isinstance(container, str):
        return isinstance(value, str) and value in container
    return isinstance(container, (dict, list)) and value in container


_OPERATORS = {"+": operator.add, "%": lambda a, b: int(a) % int(b), "==": operator.eq, "!=": operator.ne, "in": _within}


class TemplateError(ValueError):
    """The template is not in the language described above."""


class Template:
    """A compiled template: a function from its variables to pieces of text, each with whether it is to be learnt."""

    def __init__(self, tree: list[Node], filters: Mapping[str, Callable[[Any], Any]]):
        self._tree, self._run = tree, _block(tree, filters)

    def __call__(self, variables: Mapping[str, Any]) -> Pieces:
        return self._run(dict(variables))

    def reads_once(self, name: str) -> bool:
        """Whether all that happens to a variable is one ``for`` over it, so that it may be an iterator."""
        uses = _uses(self._tree, name)
        return uses == 0 or uses == 1 and _looped_over(self._tree, name)


def compile_template(source: str, filters: Mapping[str, Callable[[Any], Any]] = {}) -> Template:
    """Compile a template.

    Pieces come one at a time, and ``for`` takes its items one at a time, so
    a template that ``reads_once`` renders conversations of any length.
    """
    tags = _tags(source)
    body, end = _parse_block(tags, ())
    assert end is None
    return Template(_fold_block(body, filters), filters)


def _uses(part: Any, name: str) -> int:
    """How often a part of the syntax tree names a variable."""
    if part == ("name", name):
        return 1
    return sum(_uses(inner, name) for inner in part) if isinstance(part, (tuple, list)) else 0


def _looped_over(nodes: list[Node], name: str) -> bool:
    """Whether a ``for`` that isn't inside another goes over a variable."""
    for kind, *parts in nodes:
        if kind == "for" and parts[1] == ("name", name):
            return True
        bodies = [body for _, body in parts[0]] if kind == "if" else [parts[0]] if kind == "generation" else []
        if any(_looped_over(body, name) for body in bodies):
            return True
    return False


# Syntax tree


def _tags(source: str) -> Iterator[tuple[str, str]]:
    """Text, values and statements in order, with stripped white space."""
    at, strip = 0, False
    for tag in _TAG.finditer(source):
        text = source[at : tag.start()]
        text = text.lstrip() if strip else text
        yield "text", text.rstrip() if tag[0][2] == "-" else text
        yield tag.lastgroup, tag[tag.lastgroup]
        at, strip = tag.end(), tag[0][-3] == "-"
    yield "text", source[at:].lstrip() if strip else source[at:]


def _parse_block(tags: Iterator[tuple[str, str]], ends: tuple[str, ...]) -> tuple[list[Node], str | None]:
    """Nodes up to a statement whose first word is in ``ends``, and that statement."""
    nodes: list[Node] = []
    for kind, content in tags:
        if kind == "text":
            nodes.append(("text", content))
            continue
        if kind == "value":
            nodes.append(("value", _parse_expression(content)))
            continue
        word, _, rest = content.partition(" ")
        if word in ends:
            return nodes, content
        if word == "for" and (found := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
            nodes.append(("for", found[1], _parse_expression(found[2]), _parse_block(tags, ("endfor",))[0]))
        elif word == "set" and (found := re.fullmatch(r"(\w+)\s*=\s*(.+)", rest, re.DOTALL)):
            nodes.append(("set", found[1], _parse_expression(found[2])))
        elif word == "generation" and not rest:
            nodes.append(("generation", _parse_block(tags, ("endgeneration",))[0]))
        elif word == "if":
            nodes.append(_parse_if(tags, rest))
        else:
            raise TemplateError(f"unknown or misplaced statement: {content}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return nodes, None


def _parse_if(tags: Iterator[tuple[str, str]], condition: str) -> Node:
    branches = []
    while True:
        body, end = _parse_block(tags, ("elif", "else", "endif"))
        branches.append((_parse_expression(condition), body))
        word, _, condition = end.partition(" ")
        if word == "else":
            branches.append((("constant", True), _parse_block(tags, ("endif",))[0]))
        if word != "elif":
            return ("if", branches)


class _Tokens:
    """Tokens of an expression with one token of sight."""

    def __init__(self, text: str):
        self.items, at = [], 0
        text = text.rstrip()
        while at < len(text):
            found = _TOKEN.match(text, at)
            if not found:
                raise TemplateError(f"can't read expression: {text}")
            self.items.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.items = [*self.items, ("end", "")][::-1]

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of these, which are signs or words."""
        kind, text = self.items[-1]
        return self.items.pop()[1] if kind in ("sign", "name") and text in wanted else None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"expected {wanted} before {self.items[-1][1] or 'the end'}")


def _parse_expression(text: str) -> Node:
    tokens = _Tokens(text)
    node = _parse_or(tokens)
    if tokens.items[-1][0] != "end":
        raise TemplateError(f"unexpected {tokens.items[-1][1]} in: {text}")
    return node


def _parse_or(tokens: _Tokens) -> Node:
    node = _parse_and(tokens)
    while tokens.take("or"):
        node = ("or", node, _parse_and(tokens))
    return node


def _parse_and(tokens: _Tokens) -> Node:
    node = _parse_not(tokens)
    while tokens.take("and"):
        node = ("and", node, _parse_not(tokens))
    return node


def _parse_not(tokens: _Tokens) -> Node:
    if tokens.take("not"):
        return ("not", _parse_not(tokens))
    node = _parse_sum(tokens)
    while sign := tokens.take("==", "!=", "in", "is"):
        if sign == "is":
            absent = tokens.take("not")
            tokens.need("defined")
            node = ("not", ("defined", node)) if absent else ("defined", node)
        else:
            node = ("binary", sign, node, _parse_sum(tokens))
    return node


def _parse_sum(tokens: _Tokens) -> Node:
    node = _parse_remainder(tokens)
    while tokens.take("+"):
        node = ("binary", "+", node, _parse_remainder(tokens))
    return node


def _parse_remainder(tokens: _Tokens) -> Node:
    node = _parse_value(tokens)
    while tokens.take("%"):
        node = ("binary", "%", node, _parse_value(tokens))
    return node


def _parse_value(tokens: _Tokens) -> Node:
    if tokens.take("("):
        node = _parse_or(tokens)
        tokens.need(")")
    else:
        kind, text = tokens.items.pop()
        if kind == "string":
            node = ("constant", re.sub(r"\\(.)", lambda c: _ESCAPES.get(c[1], c[1]), text[1:-1], flags=re.DOTALL))
        elif kind == "int":
            node = ("constant", int(text))
        elif kind == "name":
            node = ("constant", _CONSTANTS[text]) if text in _CONSTANTS else ("name", text)
        else:
            raise TemplateError(f"expected a value before {text or 'the end'}")
    while sign := tokens.take(".", "[", "|"):
        if sign == "[":
            start = ("constant", None) if tokens.take(":") else _parse_or(tokens)
            if start == ("constant", None) or tokens.take(":"):
                stop = ("constant", None) if tokens.take("]") else _parse_or(tokens)
                node = ("slice", node, start, stop)
                if stop == ("constant", None):
                    continue
            else:
                node = ("item", node, start)
            tokens.need("]")
        else:
            kind, text = tokens.items.pop()
            if kind != "name":
                raise TemplateError(f"expected a name after {sign}")
            node = ("item", node, ("constant", text)) if sign == "." else ("filter", text, node)
    return node


# Constant folding


def _fold(node: Node, filters: Mapping[str, Callable]) -> Node:
    """Replace an expression without variables by its value."""
    parts = tuple(_fold(part, filters) if isinstance(part, tuple) else part for part in node) if node[0] != "constant" else node
    if node[0] in ("constant", "name") or any(isinstance(part, tuple) and part[0] != "constant" for part in parts):
        return parts
    return ("constant", _expression(parts, filters)({}))


def _fold_block(nodes: list[Node], filters: Mapping[str, Callable]) -> list[Node]:
    """Fold expressions, drop branches that are never taken, join neighbouring text."""
    folded: list[Node] = []
    for kind, *parts in nodes:
        if kind == "value":
            value = _fold(parts[0], filters)
            new = [("text", _text(value[1])) if value[0] == "constant" else ("value", value)]
        elif kind == "set":
            new = [("set", parts[0], _fold(parts[1], filters))]
        elif kind == "for":
            new = [("for", parts[0], _fold(parts[1], filters), _fold_block(parts[2], filters))]
        elif kind == "generation":
            new = [("generation", _fold_block(parts[0], filters))]
        elif kind == "if":
            branches = [(_fold(condition, filters), _fold_block(body, filters)) for condition, body in parts[0]]
            branches = [(c, body) for c, body in branches if c[0] != "constant" or c[1]]
            sure = next((i for i, (c, _) in enumerate(branches) if c[0] == "constant"), len(branches))
            new = branches[0][1] if sure == 0 and branches else [("if", branches[: sure + 1])] if branches else []
        else:
            new = [(kind, *parts)]
        for node in new:
            if node[0] == "text" and folded and folded[-1][0] == "text":
                folded[-1] = ("text", folded[-1][1] + node[1])
            elif node != ("text", ""):
                folded.append(node)
    return folded


# Closures


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _item(container: Any, key: Any) -> Any:
    if isinstance(container, list):
        return container[key] if isinstance(key, int) and -len(container) <= key < len(container) else None
    return container.get(key) if isinstance(container, dict) else None


def _slice(container: Any, start: Any, stop: Any) -> Any:
    return container[start:stop] if isinstance(container, (list, str)) else None


def _expression(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict], Any]:
    kind, *parts = node
    if kind == "constant":
        return lambda scope, value=parts[0]: value
    if kind == "name":
        return lambda scope, name=parts[0]: scope.get(name)
    if kind == "filter":
        if parts[0] not in filters:
            raise TemplateError(f"unknown filter: {parts[0]}")
        call, inner = filters[parts[0]], _expression(parts[1], filters)
        return lambda scope: call(inner(scope))
    if kind == "not":
        inner = _expression(parts[0], filters)
        return lambda scope: not inner(scope)
    if kind == "defined":
        inner = _expression(parts[0], filters)
        return lambda scope: inner(scope) is not None
    if kind == "slice":
        whole, start, stop = (_expression(part, filters) for part in parts)
        return lambda scope: _slice(whole(scope), start(scope), stop(scope))
    left, right = (_expression(part, filters) for part in parts[-2:])
    if kind == "and":
        return lambda scope: left(scope) and right(scope)
    if kind == "or":
        return lambda scope: left(scope) or right(scope)
    if kind == "item":
        return lambda scope: _item(left(scope), right(scope))
    apply = _OPERATORS[parts[0]]
    return lambda scope: apply(left(scope), right(scope))


def _block(nodes: list[Node], filters: Mapping[str, Callable]) -> Callable[[dict], Pieces]:
    steps = [_statement(node, filters) for node in nodes]

    def run(scope: dict) -> Pieces:
        for step in steps:
            yield from step(scope)

    return run


def _statement(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict], Pieces]:
    kind, *parts = node
    if kind == "text":
        piece = ((parts[0], False),)
        return lambda scope: piece
    if kind == "value":
        value = _expression(parts[0], filters)
        return lambda scope: ((_text(value(scope)), False),)
    if kind == "set":
        name, value = parts[0], _expression(parts[1], filters)

        def assign(scope: dict) -> Pieces:
            scope[name] = value(scope)
            return ()

        return assign
    if kind == "generation":
        learnt = _block(parts[0], filters)
        return lambda scope: ((text, True) for text, _ in learnt(scope))
    if kind == "if":
        branches = [(_expression(condition, filters), _block(body, filters)) for condition, body in parts[0]]
        return lambda scope: next((body(scope) for condition, body in branches if condition(scope)), ())
    name, items, body = parts[0], _expression(parts[1], filters), _block(parts[2], filters)

    def loop(scope: dict) -> Pieces:
        for i, (item, last) in enumerate(_with_last(items(scope) or ())):
            yield from body({**scope, name: item, "loop": {"index0": i, "first": i == 0, "last": last}})

    return loop


def _with_last(items: Iterable) -> Iterator[tuple[Any, bool]]:
    """Each item with whether it is the last, looking one item ahead."""
    items = iter(items)
    for item in items:
        for following in items:
            yield item, False
            item = following
        yield item, True
