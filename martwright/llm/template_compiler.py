"""Compile a chat template once, so that rendering a conversation only calls closures.

Anything that depends only on literals and the given constants is evaluated at compile time: constants are folded, dead
branches eliminated and adjacent text merged. No source code is generated or evaluated.

A template accesses the conversation through a single top-level loop over ``messages``. This lets different tasks render
a long conversation in chunks that concatenate to exactly the full output.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence

from martwright.llm.template_syntax import (
    Assignment,
    IfStatement,
    Conditional,
    Constant,
    Expression,
    Generation,
    Loop,
    Name,
    Operation,
    Output,
    Statement,
    TemplateError,
    parse,
)

Span = tuple[int, int]


def _to_text(value) -> str:
    return "" if value is None else str(value)


def _look_up(container, key):
    """Return ``container[key]`` for a dict, list or string, or None if there is no such entry."""
    if isinstance(container, dict):
        return container.get(key)
    is_index = (
        isinstance(container, (list, str))
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if is_index else None


_OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, container: value in container,
    "not in": lambda value, container: value not in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "//": operator.floordiv,
    # Numbers only: on strings, these two would allow unbounded repetition and formatting.
    "*": lambda left, right: operator.index(left) * operator.index(right),
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "[]": _look_up,
    "list": lambda *items: list(items),
    "|length": len,
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
    "|lower": lambda value: _to_text(value).lower(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
}


def _walk_nodes(tree) -> Iterator:
    """Recursively yield every node of a syntax tree."""
    if isinstance(tree, (list, tuple)) and not isinstance(tree, Constant):
        yield tree
        for child in tree:
            yield from _walk_nodes(child)


def _fold_expression(value: Expression, constants: Mapping[str, object]) -> Expression:
    match value:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Conditional(test, then, otherwise):
            if isinstance(test := _fold_expression(test, constants), Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Conditional(
                test,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
        case Operation(symbol, operands):
            if symbol not in _OPERATIONS:
                raise TemplateError(f"There is no filter '{symbol}'.")
            operands = tuple(
                _fold_expression(operand, constants) for operand in operands
            )
            if not all(isinstance(operand, Constant) for operand in operands):
                return Operation(symbol, operands)
            try:
                return Constant(
                    _OPERATIONS[symbol](*(operand.value for operand in operands))
                )
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(
                    f"'{symbol}' cannot be applied: {error}."
                ) from error
    return value


def fold_constants(
    statements: Sequence[Statement], constants: Mapping[str, object]
) -> list[Statement]:
    """Fold constant expressions, eliminate dead branches and merge adjacent constant output."""
    folded = []
    for statement in statements:
        match statement:
            case Output(value):
                folded.append(Output(_fold_expression(value, constants)))
            case Assignment(name, value):
                folded.append(Assignment(name, _fold_expression(value, constants)))
            case Loop(name, items, body):
                folded.append(
                    Loop(
                        name,
                        _fold_expression(items, constants),
                        fold_constants(body, constants),
                    )
                )
            case Generation(body):
                folded.append(Generation(fold_constants(body, constants)))
            case IfStatement(test, then, otherwise):
                if isinstance(test := _fold_expression(test, constants), Constant):
                    folded += fold_constants(
                        then if test.value else otherwise, constants
                    )
                else:
                    folded.append(
                        IfStatement(
                            test,
                            fold_constants(then, constants),
                            fold_constants(otherwise, constants),
                        )
                    )
    merged, text = [], ""
    for statement in [*folded, None]:
        if isinstance(statement, Output) and isinstance(statement.value, Constant):
            text += _to_text(statement.value.value)
        else:
            merged += [Output(Constant(text)), statement] if text else [statement]
            text = ""
    return merged[:-1]


class _RenderBuffer:
    """Accumulates rendered text and its generation spans, measured in code points."""

    def __init__(self):
        self.parts, self.length, self.spans = [], 0, []


def _compile_expression(value: Expression) -> Callable[[dict], object]:
    match value:
        case Constant(constant):
            return lambda scope: constant
        case Name(name):
            return lambda scope: scope.get(name)
        case Conditional():
            test, then, otherwise = map(_compile_expression, value)
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case Operation(symbol, operands):
            apply = _OPERATIONS[symbol]
            arguments = list(map(_compile_expression, operands))
            return lambda scope: apply(*[argument(scope) for argument in arguments])


def _compile_statement(statement: Statement) -> Callable[[dict, _RenderBuffer], None]:
    match statement:
        case Output(value):
            evaluate = _compile_expression(value)

            def run(scope, buffer):
                buffer.parts.append(text := _to_text(evaluate(scope)))
                buffer.length += len(text)

        case Assignment(name, value):
            evaluate = _compile_expression(value)

            def run(scope, buffer):
                scope[name] = evaluate(scope)

        case IfStatement(test, then, otherwise):
            evaluate, run_then, run_otherwise = (
                _compile_expression(test),
                _compile_statements(then),
                _compile_statements(otherwise),
            )

            def run(scope, buffer):
                (run_then if evaluate(scope) else run_otherwise)(scope, buffer)

        case Generation(body):
            if any(isinstance(node, Generation) for node in _walk_nodes(body)):
                raise TemplateError("Generation blocks cannot be nested.")
            run_body = _compile_statements(body)

            def run(scope, buffer):
                start = buffer.length
                run_body(scope, buffer)
                buffer.spans.append((start, buffer.length))

        case Loop(_, items, _):
            evaluate, run_loop = _compile_expression(items), _compile_loop(statement)

            def run(scope, buffer):
                values = evaluate(scope) or []
                run_loop(scope, buffer, values, 0, len(values))

    return run


def _compile_statements(
    statements: Sequence[Statement],
) -> Callable[[dict, _RenderBuffer], None]:
    steps = list(map(_compile_statement, statements))

    def run(scope, buffer):
        for step in steps:
            step(scope, buffer)

    return run


def _compile_loop(
    loop: Loop,
) -> Callable[[dict, _RenderBuffer, Sequence, int, int], None]:
    name = loop.name
    run_body = _compile_statements(loop.body)

    def run(scope, buffer, values, offset, total):
        for index, value in enumerate(values, offset):
            loop_vars = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index + 1 == total,
            }
            run_body(
                {**scope, name: value, "loop": {**loop_vars, "length": total}}, buffer
            )

    return run


def compile_template(
    source: str, constants: Mapping[str, object]
) -> Callable[..., tuple[str, list[Span]]]:
    """Compile a template into a function that takes ``messages`` and returns the text and its generation spans.

    To render a chunk of a conversation, also pass the ``offset`` of its first message and the conversation's ``total``
    message count.
    """
    tree = parse(source)
    variables = {
        node.name for node in _walk_nodes(tree) if isinstance(node, (Assignment, Loop))
    } | {"loop"}
    if conflicts := variables & {"messages", *constants}:
        raise TemplateError(f"{sorted(conflicts)} cannot be assigned to.")
    tree = fold_constants(tree, constants)
    loop_indices = [
        index
        for index, node in enumerate(tree)
        if isinstance(node, Loop) and isinstance(node.items, Name)
    ]
    loop_indices = [
        index for index in loop_indices if tree[index].items.name == "messages"
    ]
    free_names = [
        node.name
        for node in _walk_nodes(tree)
        if isinstance(node, Name) and node.name not in variables
    ]
    if undefined := set(free_names) - {"messages"}:
        raise TemplateError(f"Nothing defines {sorted(undefined)}.")
    if len(loop_indices) != 1 or len(free_names) != 1:
        raise TemplateError(
            "A template uses 'messages' exactly once, in a loop at its top level."
        )
    run_prefix = _compile_statements(tree[: loop_indices[0]])
    run_loop = _compile_loop(tree[loop_indices[0]])
    run_suffix = _compile_statements(tree[loop_indices[0] + 1 :])

    def render(
        messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> tuple[str, list[Span]]:
        total = len(messages) if total is None else total
        scope, buffer = {}, _RenderBuffer()
        # Later chunks need the prefix's assignments, but not its output.
        run_prefix(scope, _RenderBuffer() if offset else buffer)
        run_loop(scope, buffer, messages, offset, total)
        if offset + len(messages) == total:
            run_suffix(scope, buffer)
        return "".join(buffer.parts), buffer.spans

    return render
