"""Compile a chat template by constant-folding its syntax tree and converting it to closures.

No Python source is generated or evaluated. A template can apply only the ``OPERATIONS`` below, to
strings, numbers, lists and dictionaries, and its work is bounded by the size of its input.
"""

import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import Any, NamedTuple

from tillroll.llm.template_syntax import (
    Assignment,
    Body,
    Branch,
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

MAX_NESTED_LOOPS = 2
MAX_TEXT_CHARS = 1 << 28
MAX_LIST_ITEMS = 1 << 20

Variables = dict[str, Any]


class RenderResult(NamedTuple):
    """Rendered text and the ``(start, end)`` code point offsets of its generation blocks."""

    text: str
    generations: list[tuple[int, int]]


class ListSlice(list):
    """A slice starting at ``offset`` of a list of ``total`` items, used for chunked rendering."""

    def __init__(self, items: list, offset: int, total: int):
        super().__init__(items)
        self.offset, self.total = offset, total


def _to_text(value: Any) -> str:
    if isinstance(value, (list, dict)):
        raise TemplateError("a list or a message can't be written as a whole")
    return "" if value is None else str(value)


def _add(left: Any, right: Any) -> Any:
    limit = MAX_TEXT_CHARS if isinstance(left, str) else MAX_LIST_ITEMS
    if isinstance(left, (str, list)) and len(left) + len(right) > limit:
        raise TemplateError("a value has grown too large")
    return left + right


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    in_range = (
        isinstance(key, int) and container and -len(container) <= key < len(container)
    )
    return container[key] if in_range else None


def _raise_template_error(message: Any) -> None:
    raise TemplateError(_to_text(message))


OPERATIONS: dict[str, Callable[..., Any]] = {
    "+": _add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % operator.index(right),
    "~": lambda left, right: _add(_to_text(left), _to_text(right)),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "item": _get_item,
    "slice": lambda items, start, end: items[start:end],
    "list": lambda *items: list(items),
    "raise": _raise_template_error,
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|default": lambda value, fallback="": fallback if value is None else value,
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}
# These operators evaluate their operands lazily.
SHORT_CIRCUIT_OPERATORS = {"and", "or", "if"}
OPERAND_ERRORS = (TypeError, KeyError, ZeroDivisionError)


class Template:
    """A compiled template. ``constants`` holds the variables that are fixed across renders."""

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None):
        try:
            parsed = parse(source)
            _validate_node(parsed)
            self.tree = fold_constants(parsed, dict(constants or {}))
            self._run = _compile_body(self.tree)
        except RecursionError:
            raise TemplateError("the template is nested too deeply") from None
        self._constants = dict(constants or {})

    def render(self, **variables: Any) -> RenderResult:
        """Render the template. Given a ``ListSlice``, return only the output for that slice."""
        buffer = _OutputBuffer()
        try:
            self._run({**variables, **self._constants}, buffer)
        except OPERAND_ERRORS as error:
            raise TemplateError(
                f"an operation doesn't suit its operands: {error}"
            ) from None
        return buffer.finished or buffer.rendered()

    def renders_in_stretches(self, name: str) -> bool:
        """Return whether the list ``name`` is used by one top-level loop and nowhere else.

        Loop iterations share no state, so the outputs of consecutive slices of such a list
        concatenate to the output of the whole list.
        """
        is_iterated = any(
            isinstance(node, Loop) and node.items == Name(name) for node in self.tree
        )
        return is_iterated and sum(node == Name(name) for node in _walk(self.tree)) == 1


def fold_constants(body: Body, constants: Variables) -> Body:
    """Evaluate constant expressions, drop dead branches and merge adjacent constant output.

    ``constants`` is updated in place to hold the values known after the body runs.
    """
    folded: list[Statement] = []
    for statement in body:
        for node in _fold_statement(statement, constants):
            match node, folded[-1:]:
                case Output(Constant(value)), [Output(Constant(prev_text))]:
                    folded[-1] = Output(Constant(_add(prev_text, _to_text(value))))
                case Output(Constant(value)), _:
                    folded += (
                        [Output(Constant(_to_text(value)))] if _to_text(value) else []
                    )
                case _:
                    folded.append(node)
    return tuple(folded)


def _fold_statement(statement: Statement, constants: Variables) -> Body:
    match statement:
        case Output(value):
            return (Output(_fold_expression(value, constants)),)
        case Assignment(name, value):
            value = _fold_expression(value, constants)
            constants.pop(name, None)
            if isinstance(value, Constant):
                constants[name] = value.value
            return (Assignment(name, value),)
        case Branch(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, constants)
            branch = Branch(
                test,
                fold_constants(then, dict(constants)),
                fold_constants(otherwise, dict(constants)),
            )
            for node in _walk(branch):
                if isinstance(node, Assignment):
                    constants.pop(node.name, None)
            return (branch,)
        case Loop(name, items, body):
            loop_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            return (
                Loop(
                    name,
                    _fold_expression(items, constants),
                    fold_constants(body, loop_constants),
                ),
            )
        case Generation(body):
            return (Generation(fold_constants(body, constants)),)


def _fold_expression(expression: Expression, constants: Variables) -> Expression:
    if isinstance(expression, Name) and expression.name in constants:
        return Constant(constants[expression.name])
    if not isinstance(expression, Operation):
        return expression
    operands = tuple(
        _fold_expression(operand, constants) for operand in expression.operands
    )
    match expression.operator, operands:
        case "if", (Constant(test), then, otherwise):
            return then if test else otherwise
        case "and", (Constant(value) as left, right):
            return right if value else left
        case "or", (Constant(value) as left, right):
            return left if value else right
        case name, _ if name in OPERATIONS and all(
            isinstance(x, Constant) for x in operands
        ):
            try:
                return Constant(
                    OPERATIONS[name](*[operand.value for operand in operands])
                )
            except (TemplateError, *OPERAND_ERRORS):
                # Defer the error to render time, since this expression may never be evaluated.
                return Operation(name, operands)
    return Operation(expression.operator, operands)


class _OutputBuffer:
    """Accumulates rendered text and generation spans."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.pieces: list[str] = []
        self.generations: list[tuple[int, int]] = []
        self.length = 0
        self.finished: RenderResult | None = None

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)
        if self.length > MAX_TEXT_CHARS:
            raise TemplateError("the output has grown too large")

    def rendered(self) -> RenderResult:
        return RenderResult("".join(self.pieces), list(self.generations))


Step = Callable[[Variables, _OutputBuffer], None]


def _compile_body(body: Body) -> Step:
    steps = [_compile_statement(statement) for statement in body]

    def run_all(variables: Variables, buffer: _OutputBuffer) -> None:
        for step in steps:
            step(variables, buffer)

    return steps[0] if len(steps) == 1 else run_all


def _compile_statement(statement: Statement) -> Step:
    match statement:
        case Output(Constant(text)):
            return lambda _, buffer: buffer.write(text)
        case Output(expression):
            evaluate = _compile_expression(expression)
            return lambda variables, buffer: buffer.write(_to_text(evaluate(variables)))
        case Assignment(name, expression):
            evaluate = _compile_expression(expression)
            return lambda variables, _: operator.setitem(
                variables, name, evaluate(variables)
            )
        case Branch(test, then, otherwise):
            condition = _compile_expression(test)
            run_then = _compile_body(then)
            run_else = _compile_body(otherwise)
            return lambda variables, buffer: (
                run_then if condition(variables) else run_else
            )(variables, buffer)
        case Loop(name, items, body):
            return _compile_loop(name, _compile_expression(items), _compile_body(body))
        case Generation(body):
            return _compile_generation(_compile_body(body))


def _compile_loop(
    name: str, evaluate_items: Callable[[Variables], Any], body: Step
) -> Step:
    def run_loop(variables: Variables, buffer: _OutputBuffer) -> None:
        items = evaluate_items(variables) or []
        if not isinstance(items, list):
            raise TemplateError("only a list can be looped over")
        offset, total = (
            (items.offset, items.total) if type(items) is ListSlice else (0, len(items))
        )
        if offset:
            buffer.clear()
        for i, item in enumerate(items, offset):
            loop_context = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i == total - 1,
            }
            body(
                {**variables, name: item, "loop": {**loop_context, "length": total}},
                buffer,
            )
        if offset + len(items) < total:
            buffer.finished = buffer.rendered()

    return run_loop


def _compile_generation(body: Step) -> Step:
    def run_generation(variables: Variables, buffer: _OutputBuffer) -> None:
        start = buffer.length
        num_prior_spans = len(buffer.generations)
        body(variables, buffer)
        buffer.generations[num_prior_spans:] = (
            [(start, buffer.length)] if buffer.length > start else []
        )

    return run_generation


def _compile_expression(expression: Expression) -> Callable[[Variables], Any]:
    match expression:
        case Constant(value):
            return lambda _: value
        case Name(name):
            return lambda variables: variables.get(name)
    apply = OPERATIONS.get(expression.operator)
    match expression.operator, [
        _compile_expression(operand) for operand in expression.operands
    ]:
        case "if", [test, then, otherwise]:
            return lambda variables: (
                then(variables) if test(variables) else otherwise(variables)
            )
        case "and", [left, right]:
            return lambda variables: left(variables) and right(variables)
        case "or", [left, right]:
            return lambda variables: left(variables) or right(variables)
        case _, [left, right]:
            return lambda variables: apply(left(variables), right(variables))
        case _, operands:
            return lambda variables: apply(
                *[operand(variables) for operand in operands]
            )


def _children(node: Any) -> tuple:
    if is_dataclass(node) and not isinstance(node, Constant):
        return tuple(getattr(node, field.name) for field in fields(node))
    return node if isinstance(node, tuple) else ()


def _walk(node: Any) -> Iterator[Any]:
    yield node
    for child in _children(node):
        yield from _walk(child)


def _validate_node(node: Any, loop_depth: int = 0) -> None:
    """Reject constructs the sandbox doesn't allow, even in branches that folding would drop."""
    if (
        isinstance(node, Operation)
        and node.operator not in OPERATIONS.keys() | SHORT_CIRCUIT_OPERATORS
    ):
        raise TemplateError(f"there is no filter {node.operator[1:]!r}")
    loop_depth += isinstance(node, Loop)
    if loop_depth > MAX_NESTED_LOOPS:
        raise TemplateError(f"loops may be nested {MAX_NESTED_LOOPS} deep at most")
    for child in _children(node):
        _validate_node(child, loop_depth)
