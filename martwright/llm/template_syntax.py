"""Parse the chat template language into a syntax tree.

    {{ value }}                                      outputs a value
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% for name in items %} {% endfor %}             exposes loop.index0, .index, .first, .last and .length
    {% set name = value %}                           scoped to the enclosing loop iteration or template
    {% generation %} {% endgeneration %}             marks the text the model is trained to generate
    {# comment #}                                    a dash inside a delimiter strips the whitespace outside it

Values are strings, integers, ``true``, ``false``, ``none``, lists and names, combined by ``. [] | * // % + - ~``,
comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``. There are no function calls or attribute access:
a dot is a key lookup, so a template can only access the plain data passed to it.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Constant(NamedTuple):
    value: object


class Name(NamedTuple):
    name: str


class Operation(NamedTuple):
    symbol: str
    operands: tuple


class Conditional(NamedTuple):
    """An expression that evaluates only the selected branch. Also represents short-circuit ``and`` and ``or``."""

    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


Expression = Constant | Name | Operation | Conditional


class Output(NamedTuple):
    value: Expression


class Assignment(NamedTuple):
    name: str
    value: Expression


class IfStatement(NamedTuple):
    test: Expression
    then: list
    otherwise: list


class Loop(NamedTuple):
    name: str
    items: Expression
    body: list


class Generation(NamedTuple):
    body: list


Statement = Output | Assignment | IfStatement | Loop | Generation

_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_TAG = re.compile(
    rf"\{{(?:#(-?).*?(-?)#|([{{%])(-?)((?:{_QUOTED}|[^'\"])*?)(-?)([%}}]))\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_QUOTED}|not\s+in\b|\w+|[=!<>]=|//|\S", re.DOTALL)
_KEYWORD_CONSTANTS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("*", "//", "%"),
)
_COMPARISON_LEVEL = 2


class _Tag:
    """Recursive descent parser for the tokens between one pair of delimiters."""

    def __init__(self, source: str):
        self._source = source
        self._tokens = _TOKEN.findall(source)[::-1]

    def fail(self, expected: str):
        raise TemplateError(f"Expected {expected} in '{self._source.strip()}'.")

    def take(self, *choices: str) -> str | None:
        if self._tokens and " ".join(self._tokens[-1].split()) in choices:
            return " ".join(self._tokens.pop().split())
        return None

    def expect(self, token: str) -> None:
        if not self.take(token):
            self.fail(f"'{token}'")

    def name(self) -> str:
        return (
            self._tokens.pop()
            if self._tokens and self._tokens[-1].isidentifier()
            else self.fail("a name or value")
        )

    def end(self) -> None:
        if self._tokens:
            self.fail(f"the end before '{self._tokens[-1]}'")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.end()
        return value

    def _expression(self) -> Expression:
        value = self._operation(0)
        if not self.take("if"):
            return value
        test = self._operation(0)
        return Conditional(
            test, value, self._expression() if self.take("else") else Constant(None)
        )

    def _operation(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._with_suffixes(self._atom())
        if level == _COMPARISON_LEVEL and self.take("not"):
            return Operation("not", (self._operation(level),))
        left = self._operation(level + 1)
        while symbol := self.take(*_PRECEDENCE_LEVELS[level]):
            right = self._operation(level + 1)
            short_circuit_ops = {
                "and": Conditional(left, right, left),
                "or": Conditional(left, left, right),
            }
            left = short_circuit_ops.get(symbol, Operation(symbol, (left, right)))
        return left

    def _with_suffixes(self, value: Expression) -> Expression:
        while suffix := self.take(".", "[", "|"):
            if suffix == "|":
                value = Operation(f"|{self.name()}", (value,))
            elif suffix == ".":
                value = Operation("[]", (value, Constant(self.name())))
            else:
                value = Operation("[]", (value, self._expression()))
                self.expect("]")
        return value

    def _atom(self) -> Expression:
        if self.take("-"):
            return Operation("-", (Constant(0), self._with_suffixes(self._atom())))
        if self.take("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.take("["):
            items = []
            while not self.take("]"):
                if items:
                    self.expect(",")
                items.append(self._expression())
            return Operation("list", tuple(items))
        if self._tokens and re.fullmatch(_QUOTED, self._tokens[-1], re.DOTALL):
            return Constant(
                re.sub(
                    r"\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    self._tokens.pop()[1:-1],
                )
            )
        if self._tokens and self._tokens[-1].isdecimal():
            return Constant(int(self._tokens.pop()))
        name = self.name()
        return (
            Constant(_KEYWORD_CONSTANTS[name])
            if name in _KEYWORD_CONSTANTS
            else Name(name)
        )


def _tokenize_template(source: str) -> Iterator[Output | _Tag]:
    """Yield ``Output`` statements for literal text and expressions, and unparsed block tags, in source order."""
    position, strip_next = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if unclosed := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"Nothing closes '{unclosed[0]}'.")
        text = text.lstrip() if strip_next else text
        yield Output(Constant(text.rstrip() if tag and (tag[1] or tag[4]) else text))
        if tag:
            position, strip_next = tag.end(), tag[2] or tag[6]
            if tag[3] and tag[3] + tag[7] not in ("{}", "%%"):
                raise TemplateError(f"The delimiters of '{tag[0]}' do not match.")
            if tag[3]:
                yield (
                    _Tag(tag[5])
                    if tag[3] == "%"
                    else Output(_Tag(tag[5]).last_expression())
                )


def _parse_body(
    tokens: Iterator[Output | _Tag], *end_keywords: str
) -> tuple[list[Statement], str | None, _Tag | None]:
    """Parse up to one of ``end_keywords`` and return the statements, the matched keyword and the rest of its tag."""
    statements = []
    for token in tokens:
        if isinstance(token, Output):
            statements.append(token)
        elif end_keyword := token.take(*end_keywords):
            if end_keyword != "elif":
                token.end()
            return statements, end_keyword, token
        else:
            statements.append(_parse_statement(token, tokens))
    if end_keywords:
        raise TemplateError(f"The template ends before '{end_keywords[-1]}'.")
    return statements, None, None


def _parse_if(tag: _Tag, tokens: Iterator[Output | _Tag]) -> IfStatement:
    test = tag.last_expression()
    then, end_keyword, end_tag = _parse_body(tokens, "elif", "else", "endif")
    if end_keyword == "elif":
        return IfStatement(test, then, [_parse_if(end_tag, tokens)])
    return IfStatement(
        test, then, _parse_body(tokens, "endif")[0] if end_keyword == "else" else []
    )


def _parse_statement(tag: _Tag, tokens: Iterator[Output | _Tag]) -> Statement:
    keyword = tag.take("if", "for", "set", "generation") or tag.fail(
        "if, for, set or generation"
    )
    if keyword == "if":
        return _parse_if(tag, tokens)
    if keyword == "generation":
        tag.end()
        return Generation(_parse_body(tokens, "endgeneration")[0])
    name = tag.name()
    tag.expect("in" if keyword == "for" else "=")
    value = tag.last_expression()
    return (
        Loop(name, value, _parse_body(tokens, "endfor")[0])
        if keyword == "for"
        else Assignment(name, value)
    )


def parse(source: str) -> list[Statement]:
    return _parse_body(_tokenize_template(source))[0]
