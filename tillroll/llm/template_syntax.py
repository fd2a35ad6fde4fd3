"""Syntax tree and parser for chat templates.

The language is the subset of Jinja that chat formats use::

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% for name in list %} {% endfor %}        with loop.index, index0, first, last and length
    {% generation %} {% endgeneration %}       marks the text a model is trained to generate

A ``-`` just inside a tag strips the whitespace on that side. Expressions support strings,
integers, lists, ``true``, ``false``, ``none``, names, ``a.b``, ``a[b]``, ``a[b:c]``,
``a | filter``, ``+ - % ~``, comparisons, ``in``, ``not``, ``and``, ``or``, ``a if b else c`` and
``raise_exception(text)``. Other calls and Python attribute access are not supported.
"""

import re
from dataclasses import dataclass
from typing import Any

MAX_TEMPLATE_CHARS = 50_000

STRING_LITERAL = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
TAG_OPENING = re.compile(r"\{([{%#])(-?)")
TAG_REST = {
    "{": re.compile(rf"""((?:{STRING_LITERAL}|[^'"])*?)(-?)\}}\}}""", re.DOTALL),
    "%": re.compile(rf"""((?:{STRING_LITERAL}|[^'"])*?)(-?)%\}}""", re.DOTALL),
    "#": re.compile(r"(.*?)(-?)#\}", re.DOTALL),
}
TOKEN = re.compile(rf"{STRING_LITERAL}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
LITERALS = {"true": True, "false": False, "none": None}
KEYWORDS = {"and", "or", "not", "in", "if", "else", *LITERALS}
ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

# Higher values bind more tightly; unary ``not`` falls between ``and`` and the comparisons.
NOT_PRECEDENCE = 3
OPERATOR_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(["==", "!=", "<", "<=", ">", ">=", "in", "not"], 4),
    **dict.fromkeys(["+", "-"], 5),
    "~": 6,
    "%": 7,
}


class TemplateError(ValueError):
    """Raised when a template fails to parse, violates the sandbox, or rejects its input."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: Any


@dataclass(frozen=True)
class Name:
    """A variable reference. Undefined variables evaluate to ``none``."""

    name: str


@dataclass(frozen=True)
class Operation:
    """An operator or filter applied to its operands."""

    operator: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Output:
    """Writes a value. Literal text between tags is represented as the output of a constant."""

    value: "Expression"


@dataclass(frozen=True)
class Assignment:
    """Sets a variable for the rest of the template or the current loop iteration."""

    name: str
    value: "Expression"


@dataclass(frozen=True)
class Branch:
    """Runs ``then`` if ``test`` is truthy, and ``otherwise`` if not."""

    test: "Expression"
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class Loop:
    """Runs its body for each item of a list."""

    name: str
    items: "Expression"
    body: "Body"


@dataclass(frozen=True)
class Generation:
    """Includes the output of its body in the loss mask."""

    body: "Body"


Expression = Constant | Name | Operation
Statement = Output | Assignment | Branch | Loop | Generation
Body = tuple[Statement, ...]


def parse(source: str) -> Body:
    """Parse a template into a syntax tree."""
    if len(source) > MAX_TEMPLATE_CHARS:
        raise TemplateError(
            f"a template may have {MAX_TEMPLATE_CHARS} characters at most"
        )
    return _parse_body(_tokenize(source)[::-1])[0]


class _Tag:
    """Token stream and recursive descent parser for a single tag."""

    def __init__(self, code: str, is_output: bool):
        self.code = code.strip()
        self.is_output = is_output
        self.tokens = ["", *reversed(TOKEN.findall(code))]
        self.keyword = None if is_output else self.take()

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in the tag {self.code!r}")

    def take(self) -> str:
        if not self.tokens[-1]:
            raise self.error("something is missing")
        return self.tokens.pop()

    def accept(self, token: str) -> bool:
        return self.tokens[-1] == token and bool(self.tokens.pop())

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.error(f"{token!r} is missing")

    def finish(self) -> None:
        if self.tokens[-1]:
            raise self.error(f"{self.tokens[-1]!r} is not allowed")

    def name(self) -> str:
        token = self.take()
        if not re.fullmatch(r"[A-Za-z]\w*", token) or token in KEYWORDS:
            raise self.error(f"{token!r} is not a name")
        return token

    def last_expression(self) -> Expression:
        value = self.expression()
        self.finish()
        return value

    def expression(self) -> Expression:
        value = self._binary(0)
        if not self.accept("if"):
            return value
        test = self._binary(0)
        otherwise = self.expression() if self.accept("else") else Constant(None)
        return Operation("if", (test, value, otherwise))

    def _binary(self, outer_precedence: int) -> Expression:
        is_negated = self.accept("not")
        left = (
            Operation("not", (self._binary(NOT_PRECEDENCE),))
            if is_negated
            else self._term()
        )
        while OPERATOR_PRECEDENCE.get(self.tokens[-1], 0) > outer_precedence:
            operator = self.take()
            if operator == "not":
                self.expect("in")
                left = Operation(
                    "not",
                    (Operation("in", (left, self._binary(OPERATOR_PRECEDENCE["in"]))),),
                )
            else:
                left = Operation(
                    operator, (left, self._binary(OPERATOR_PRECEDENCE[operator]))
                )
        return left

    def _term(self) -> Expression:
        if self.accept("-"):
            return Operation("-", (Constant(0), self._term()))
        value = self._atom()
        while True:
            if self.accept("."):
                value = Operation("item", (value, Constant(self.name())))
            elif self.accept("["):
                value = self._subscript(value)
            elif self.accept("|"):
                name = self.name()
                arguments = self._listed(")") if self.accept("(") else ()
                value = Operation(f"|{name}", (value, *arguments))
            else:
                return value

    def _subscript(self, value: Expression) -> Expression:
        start = Constant(None) if self.tokens[-1] == ":" else self.expression()
        subscript = Operation("item", (value, start))
        if self.accept(":"):
            end = Constant(None) if self.tokens[-1] == "]" else self.expression()
            subscript = Operation("slice", (value, start, end))
        self.expect("]")
        return subscript

    def _atom(self) -> Expression:
        if self.accept("("):
            value = self.expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Operation("list", self._listed("]"))
        if self.accept("raise_exception"):
            self.expect("(")
            return Operation("raise", self._listed(")"))
        token = self.tokens[-1]
        if token.isdecimal():
            return Constant(int(self.take()))
        if token in LITERALS:
            return Constant(LITERALS[self.take()])
        if len(token) > 1 and token[0] in "'\"":
            escaped_text = self.take()[1:-1]
            text = re.sub(
                r"(?s)\\(.)",
                lambda match: ESCAPES.get(match[1], match[1]),
                escaped_text,
            )
            return Constant(text)
        return Name(self.name())

    def _listed(self, end_token: str) -> tuple[Expression, ...]:
        items: list[Expression] = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self.expression())
        return tuple(items)


def _tokenize(source: str) -> list[str | _Tag]:
    segments: list[str | _Tag] = []
    while open_match := TAG_OPENING.search(source):
        tag_type = open_match[1]
        leading_text = source[: open_match.start()]
        if not (body_match := TAG_REST[tag_type].match(source, open_match.end())):
            raise TemplateError(
                f"the tag {source[open_match.start() :][:30]!r} is never closed"
            )
        segments.append(leading_text.rstrip() if open_match[2] else leading_text)
        if tag_type != "#":
            segments.append(_Tag(body_match[1], is_output=tag_type == "{"))
        source = (
            source[body_match.end() :].lstrip()
            if body_match[2]
            else source[body_match.end() :]
        )
    return [*segments, source]


def _parse_body(
    stack: list[str | _Tag], *end_keywords: str
) -> tuple[Body, _Tag | None]:
    """Parse statements up to a tag in ``end_keywords`` and return them with that tag."""
    body: list[Statement] = []
    while stack:
        segment = stack.pop()
        if isinstance(segment, str):
            body.append(Output(Constant(segment)))
        elif segment.is_output:
            body.append(Output(segment.last_expression()))
        elif segment.keyword in end_keywords:
            if segment.keyword != "elif":
                segment.finish()
            return tuple(body), segment
        else:
            body.append(_parse_statement(segment, stack))
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]} is missing")
    return tuple(body), None


def _parse_statement(tag: _Tag, stack: list[str | _Tag]) -> Statement:
    match tag.keyword:
        case "if":
            return _parse_branch(tag, stack)
        case "for":
            name = tag.name()
            tag.expect("in")
            return Loop(name, tag.last_expression(), _parse_body(stack, "endfor")[0])
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assignment(name, tag.last_expression())
        case "generation":
            tag.finish()
            return Generation(_parse_body(stack, "endgeneration")[0])
    raise tag.error(f"{tag.keyword!r} is not allowed")


def _parse_branch(tag: _Tag, stack: list[str | _Tag]) -> Branch:
    test = tag.last_expression()
    then, end_tag = _parse_body(stack, "elif", "else", "endif")
    if end_tag.keyword == "elif":
        return Branch(test, then, (_parse_branch(end_tag, stack),))
    return Branch(
        test, then, _parse_body(stack, "endif")[0] if end_tag.keyword == "else" else ()
    )
