"""A small sandboxed template language compiled to Python closures.

Syntax::

    {{ message.text | escape }}            output an expression
    {% if message.role == 'assistant' and not loop.first %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}   output inside counts for the loss

Expressions are strings, names, attribute access on the given values, ``==``,
``!=``, ``+``, ``and``, ``or``, ``not``, parentheses and filters.  Names are
looked up only in the render context, attributes only in mappings, so a template
reaches no Python object.  Constant expressions are folded when the template is
compiled and neighbouring constant output is joined.

A compiled template is a generator function: it takes the context and yields
``(text, generated)`` pieces.  Loops read any iterator once, one item ahead, so a
conversation of any length renders in constant memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")
ESCAPES = {"n": "\n", "t": "\t"}

Piece = tuple[str, bool]
Evaluate = Callable[[dict], object]


class TemplateError(ValueError):
    """The template text does not follow the language."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Attribute:
    of: object
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or a filter over its arguments."""

    name: str
    args: tuple


@dataclass
class Output:
    value: object


@dataclass
class If:
    test: object
    then: list = field(default_factory=list)
    other: list = field(default_factory=list)


@dataclass
class For:
    name: str
    over: object
    body: list = field(default_factory=list)


@dataclass
class Generation:
    body: list = field(default_factory=list)


OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: str(a) + str(b),
    "not": lambda a: not a,
}


class _Expression:
    """Recursive descent over one expression."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        source = source.strip()
        while at < len(source):
            m = TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(m.groups())
            at = m.end()
        self.at = 0

    def peek(self) -> str | None:
        if self.at == len(self.tokens):
            return None
        _, name, sign = self.tokens[self.at]
        return name or sign

    def take(self, *expected: str) -> bool:
        if self.peek() in expected and self.peek() is not None:
            self.at += 1
            return True
        return False

    def parse(self):
        node = self.either()
        if self.at != len(self.tokens):
            raise TemplateError(f"unexpected {self.peek() or 'text'!r}")
        return node

    def either(self):
        node = self.both()
        while self.take("or"):
            node = Apply("or", (node, self.both()))
        return node

    def both(self):
        node = self.negated()
        while self.take("and"):
            node = Apply("and", (node, self.negated()))
        return node

    def negated(self):
        return Apply("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self):
        node = self.joined()
        sign = self.peek()
        if self.take("==", "!="):
            node = Apply(sign, (node, self.joined()))
        return node

    def joined(self):
        node = self.filtered()
        while self.take("+"):
            node = Apply("+", (node, self.filtered()))
        return node

    def filtered(self):
        node = self.atom()
        while self.take("|"):
            name = self.peek()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            self.at += 1
            node = Apply(name, (node,))
        return node

    def atom(self):
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return node
        if self.at == len(self.tokens):
            raise TemplateError("an expression ends early")
        text, name, sign = self.tokens[self.at]
        if sign:
            raise TemplateError(f"unexpected {sign!r}")
        self.at += 1
        if text:
            return Const(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        node = Name(name)
        while self.take("."):
            attribute = self.peek()
            if attribute is None or not attribute.isidentifier() or attribute.startswith("_"):
                raise TemplateError("an attribute name must follow the dot")
            self.at += 1
            node = Attribute(node, attribute)
        return node


def fold(node, filters: dict[str, Callable]):
    """Replace every expression without names by its value."""
    if isinstance(node, Attribute):
        return Attribute(fold(node.of, filters), node.name)
    if not isinstance(node, Apply):
        return node
    args = tuple(fold(a, filters) for a in node.args)
    if node.name in ("and", "or"):
        if isinstance(args[0], Const):
            return args[1] if bool(args[0].value) == (node.name == "and") else args[0]
    elif all(isinstance(a, Const) for a in args):
        return Const((OPERATORS.get(node.name) or filters[node.name])(*(a.value for a in args)))
    return Apply(node.name, args)


def parse(source: str, filters: dict[str, Callable]) -> list:
    """The syntax tree of a template, with constants folded."""
    root: list = []
    bodies, open_blocks, at = [root], [], 0

    def expression(text: str):
        return fold(_Expression(text, filters).parse(), filters)

    for m in TAG.finditer(source):
        if m.start() > at:
            bodies[-1].append(Output(Const(source[at : m.start()])))
        at = m.end()
        if m[1] is not None:
            bodies[-1].append(Output(expression(m[1])))
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for":
            head = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
            if not head:
                raise TemplateError("a loop reads: for NAME in EXPRESSION")
            node = For(head[1], expression(head[2]))
        elif word == "if":
            node = If(expression(rest))
        elif word == "generation":
            node = Generation()
        elif word == "else" and open_blocks and isinstance(open_blocks[-1], If):
            bodies[-1] = open_blocks[-1].other
            continue
        elif open_blocks and word == "end" + type(open_blocks[-1]).__name__.lower():
            open_blocks.pop()
            bodies.pop()
            continue
        else:
            raise TemplateError(f"unexpected tag {m[2].strip()!r}")
        bodies[-1].append(node)
        open_blocks.append(node)
        bodies.append(node.then if isinstance(node, If) else node.body)
    if open_blocks:
        raise TemplateError(f"{type(open_blocks[-1]).__name__.lower()} is not closed")
    if at < len(source):
        root.append(Output(Const(source[at:])))
    return root


def _evaluator(node, filters: dict[str, Callable]) -> Evaluate:
    if isinstance(node, Const):
        return lambda context: node.value
    if isinstance(node, Name):
        return lambda context: context.get(node.name, "")
    if isinstance(node, Attribute):
        of = _evaluator(node.of, filters)

        def attribute(context):
            held = of(context)
            return held.get(node.name, "") if isinstance(held, dict) else ""

        return attribute
    args = [_evaluator(a, filters) for a in node.args]
    if node.name == "and":
        return lambda context: args[0](context) and args[1](context)
    if node.name == "or":
        return lambda context: args[0](context) or args[1](context)
    call = OPERATORS.get(node.name) or filters[node.name]
    return lambda context: call(*(a(context) for a in args))


def _items(over: Iterable) -> Iterator[tuple[object, dict]]:
    """Each item with its place in the loop, reading one item ahead."""
    rest, index, missing = iter(over), 0, object()
    item = next(rest, missing)
    while item is not missing:
        following = next(rest, missing)
        yield item, {"first": index == 0, "last": following is missing}
        item, index = following, index + 1


def _renderer(nodes: list, filters: dict[str, Callable], generated: bool) -> Callable[[dict], Iterator[Piece]]:
    steps: list = []
    for node in nodes:
        if isinstance(node, Output):
            if isinstance(node.value, Const):
                text = str(node.value.value)
                if steps and isinstance(steps[-1], str):
                    steps[-1] += text
                else:
                    steps.append(text)
            else:
                steps.append(_write(_evaluator(node.value, filters), generated))
        elif isinstance(node, Generation):
            steps.append(_renderer(node.body, filters, True))
        elif isinstance(node, If):
            branches = [_renderer(x, filters, generated) for x in (node.other, node.then)]
            if isinstance(node.test, Const):
                steps.append(branches[bool(node.test.value)])
            else:
                steps.append(_choose(_evaluator(node.test, filters), branches))
        else:
            steps.append(_loop(node.name, _evaluator(node.over, filters), _renderer(node.body, filters, generated)))

    def render(context: dict) -> Iterator[Piece]:
        for step in steps:
            if isinstance(step, str):
                yield step, generated
            else:
                yield from step(context)

    return render


def _write(value: Evaluate, generated: bool):
    return lambda context: iter([(str(value(context)), generated)])


def _choose(test: Evaluate, branches: list):
    return lambda context: branches[bool(test(context))](context)


def _loop(name: str, over: Evaluate, body):
    def run(context: dict) -> Iterator[Piece]:
        for item, place in _items(over(context)):
            yield from body({**context, name: item, "loop": place})

    return run


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[[dict], Iterator[Piece]]:
    """A function from a render context to ``(text, generated)`` pieces."""
    filters = filters or {}
    return _renderer(parse(source, filters), filters, False)
