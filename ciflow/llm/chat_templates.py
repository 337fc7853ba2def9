"""Chat templates: a small sandboxed template language, compiled to closures.

A template reads like the usual chat templates: text, ``{{ expression }}``,
``{% for %}``, ``{% if %}`` / ``{% elif %}`` / ``{% else %}``, ``{% set %}``,
``{# comment #}`` and ``{% generation %}``, which marks what a model is trained to
write.  A dash inside a tag (``{%-``, ``-%}``) strips the white space next to it.

The source is parsed into a syntax tree, constant parts are worked out once,
and the rest becomes nested Python closures.  Nothing is evaluated as Python:
expressions may read variables and fields of mappings and lists, compare, add,
choose (``a if b else c``) and apply the filters in :data:`FILTERS`
(``message.content | trim``, where ``|`` binds as in Python, after ``+``).
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ciflow.operators.ordered import number_within_groups
from ciflow.operators.spread import spread_join

MESSAGES = "messages"
LOOP = "loop"


class TemplateError(ValueError):
    """The template is malformed, or asks for something the sandbox doesn't offer."""


# --- control strings ---------------------------------------------------------


class Controls:
    """Strings that steer the format, and how texts that contain them stay readable.

    Backslashes are doubled where they stand directly before a control string or
    at the end of a text, and a control string inside a text gets one more.  So
    an even number of backslashes precedes a real control string, an odd number
    one that belongs to a text; all other text stays as it is.  What follows an
    escaped text in a template has to be a control string, or the end.
    """

    def __init__(self, *strings: str):
        for a in strings:
            if not a or "\\" in a:
                raise TemplateError(f"not usable as a control string: {a!r}")
            for b in strings:
                tails = (a[i:] for i in range(a == b or 0, len(a)))
                if any(tail.startswith(b) or b.startswith(tail) for tail in tails):
                    raise TemplateError(f"control strings overlap: {a!r}, {b!r}")
        self.strings = strings
        any_of = "|".join(map(re.escape, strings))
        # each pattern starts at most once in a run of backslashes, so long runs take linear time
        self._marked = re.compile(rf"(?<!\\)(\\*)({any_of})|(?<!\\)(\\+)\Z")

    def escape(self, text: str) -> str:
        return self._marked.sub(lambda m: 2 * (m[1] or m[3] or "") + ("\\" + m[2] if m[2] else ""), text)

    def unescape(self, text: str) -> str:
        return self._marked.sub(lambda m: "\\" * (len(m[1] or m[3] or "") // 2) + (m[2] or ""), text)

    def split(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The real control strings in order, each with the (unescaped) text that follows it."""
        at, control = 0, None
        for found in self._marked.finditer(formatted):
            if found[2] and len(found[1]) % 2 == 0:
                if control is not None:
                    yield control, self.unescape(formatted[at : found.start(2)])
                at, control = found.end(), found[2]
        if control is not None:
            yield control, self.unescape(formatted[at:])


# --- syntax tree -------------------------------------------------------------


@dataclass
class Print:
    value: ast.expr


@dataclass
class Choice:
    branches: list[tuple[ast.expr, list]]  # the last one may have the constant True


@dataclass
class Loop:
    name: str
    over: ast.expr
    body: list


@dataclass
class Assign:
    name: str
    value: ast.expr


@dataclass
class Generation:
    body: list


_TAG = re.compile(r"(\s*\{[%{#]-|\{[%{#])(.*?)(-[%}#]\}\s*|[%}#]\})", re.S)
_FOR = re.compile(r"for\s+(\w+)\s+in\s+(.+)", re.S)
_SET = re.compile(r"set\s+(\w+)\s*=\s*(.+)", re.S)


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except (SyntaxError, ValueError, RecursionError, MemoryError) as err:
        raise TemplateError(f"not an expression: {source.strip()!r}") from err


def parse(source: str) -> list:
    """The syntax tree of a template: texts, and the nodes above."""
    tokens, at = [], 0
    for tag in _TAG.finditer(source):
        tokens.append(("text", source[at : tag.start()]))
        tokens.append((tag[1].strip()[1], tag[2].strip()))
        at = tag.end()
    tokens.append(("text", source[at:]))
    tokens.reverse()  # read from the end with pop()

    def block(*ends: str) -> tuple[list, str]:
        nodes: list = []
        while tokens:
            kind, body = tokens.pop()
            word = body.split(None, 1)[0] if kind == "%" and body else ""
            if kind == "text":
                if body:
                    nodes.append(body)
            elif kind == "{":
                nodes.append(Print(_expression(body)))
            elif kind == "#":
                continue
            elif word in ends:
                return nodes, body
            elif word == "if":
                branches, condition = [], body[2:]
                while True:
                    inner, end = block("elif", "else", "endif") if condition is not None else block("endif")
                    branches.append((_expression(condition if condition is not None else "True"), inner))
                    if end == "endif":
                        break
                    condition = end[4:] if end.startswith("elif") else None
                nodes.append(Choice(branches))
            elif found := _FOR.fullmatch(body):
                nodes.append(Loop(found[1], _expression(found[2]), block("endfor")[0]))
            elif found := _SET.fullmatch(body):
                nodes.append(Assign(found[1], _expression(found[2])))
            elif body == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unknown or misplaced tag: {body!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    return block()[0]


# --- closures ----------------------------------------------------------------


@dataclass
class Output:
    """What has been written so far, and which spans of it (in code points) are generations."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    value: Any


Value = Constant | Callable[[dict], Any]

FILTERS: dict[str, Callable] = {
    "trim": lambda x: _text(x).strip(),
    "upper": lambda x: _text(x).upper(),
    "lower": lambda x: _text(x).lower(),
    "length": len,
    "string": lambda x: _text(x),
}
_COMPARE = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
    ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
    ast.Is: operator.is_, ast.IsNot: operator.is_not,
}
_NAMED = {"true": True, "false": False, "none": None}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _field(holder: Any, key: Any) -> Any:
    """A field of a mapping or an item of a list; null where there is none.  Never an attribute."""
    if isinstance(holder, Mapping):
        return holder.get(key)
    if isinstance(holder, (list, tuple, str)) and isinstance(key, int):
        return holder[key] if -len(holder) <= key < len(holder) else None
    return None


def _applied(work: Callable, *values: Value) -> Value:
    """``work`` over the values: now if all are constant, else whenever the template is rendered."""
    if all(isinstance(v, Constant) for v in values):
        return Constant(work(*[v.value for v in values]))
    get = [(lambda env, x=v.value: x) if isinstance(v, Constant) else v for v in values]
    if len(get) == 1:
        (one,) = get
        return lambda env: work(one(env))
    if len(get) == 2:
        one, two = get
        return lambda env: work(one(env), two(env))
    return lambda env: work(*[g(env) for g in get])


class Compiler:
    """Turns syntax trees into closures, with these filters besides :data:`FILTERS`."""

    def __init__(self, filters: dict[str, Callable]):
        self.filters = FILTERS | filters

    def value(self, node: ast.expr) -> Value:
        match node:
            case ast.Constant(value=str() | int() | float() | None as value):
                return Constant(value)
            case ast.Name(id=name):
                return Constant(_NAMED[name.lower()]) if name.lower() in _NAMED else lambda env: env.get(name)
            case ast.Attribute(value=holder, attr=name):
                return _applied(_field, self.value(holder), Constant(name))
            case ast.Subscript(value=holder, slice=key):
                return _applied(_field, self.value(holder), self.value(key))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)):
                if name not in self.filters:
                    raise TemplateError(f"unknown filter: {name}")
                return _applied(self.filters[name], self.value(left))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _applied(operator.add, self.value(left), self.value(right))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return _applied(operator.not_, self.value(operand))
            case ast.UnaryOp(op=ast.USub(), operand=operand):
                return _applied(operator.neg, self.value(operand))
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
                return _applied(_COMPARE[type(op)], self.value(left), self.value(right))
            case ast.BoolOp(op=op, values=values):
                first, *others = map(self.value, values)
                for other in others:
                    first = self._choice(first, other, first) if isinstance(op, ast.And) else self._choice(first, first, other)
                return first
            case ast.IfExp(test=test, body=body, orelse=other):
                return self._choice(self.value(test), self.value(body), self.value(other))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    @staticmethod
    def _choice(test: Value, then: Value, other: Value) -> Value:
        if isinstance(test, Constant):
            return then if test.value else other
        then, other = ((lambda env, x=v.value: x) if isinstance(v, Constant) else v for v in (then, other))
        return lambda env: then(env) if test(env) else other(env)

    def block(self, nodes: list) -> Callable[[dict, Output], None]:
        """One closure that renders the nodes in order; neighbouring constant texts become one."""
        steps: list[str | Callable] = []
        for node in nodes:
            for step in self.steps(node):
                if isinstance(step, str) and steps and isinstance(steps[-1], str):
                    steps[-1] += step
                elif step != "":
                    steps.append(step)
        run = [(lambda env, out, text=s: out.write(text)) if isinstance(s, str) else s for s in steps]

        def render(env: dict, out: Output) -> None:
            for step in run:
                step(env, out)

        return run[0] if len(run) == 1 else render

    def steps(self, node: Any) -> list[str | Callable]:
        """What a node does: constant texts, and closures for the rest."""
        match node:
            case str():
                return [node]
            case Print(value=source):
                value = self.value(source)
                if isinstance(value, Constant):
                    return [_text(value.value)]
                return [lambda env, out: out.write(_text(value(env)))]
            case Assign(name=name, value=source):
                value = self.value(source)
                if isinstance(value, Constant):
                    return [lambda env, out: env.update({name: value.value})]
                return [lambda env, out: env.update({name: value(env)})]
            case Choice(branches=branches):
                live = []
                for test, body in branches:
                    test = self.value(test)
                    if isinstance(test, Constant) and not test.value:
                        continue
                    if isinstance(test, Constant) and not live:
                        return [step for inner in body for step in self.steps(inner)]
                    live.append((None if isinstance(test, Constant) else test, self.block(body)))
                    if isinstance(test, Constant):
                        break

                def choose(env: dict, out: Output) -> None:
                    for test, body in live:
                        if test is None or test(env):
                            return body(env, out)

                return [choose] if live else []
            case Generation(body=body):
                inner = self.block(body)

                def generation(env: dict, out: Output) -> None:
                    start = out.length
                    inner(env, out)
                    if out.length > start:
                        out.spans.append((start, out.length))

                return [generation]
            case Loop(name=name, over=over, body=body):
                items, inner = _applied(lambda x: x, self.value(over)), self.block(body)

                def repeat(env: dict, out: Output) -> None:
                    found = list((items.value if isinstance(items, Constant) else items(env)) or [])
                    for i, item in enumerate(found):
                        inner(env | {name: item, LOOP: loop_state(i, len(found))}, out)

                return [repeat]
        raise TemplateError(f"unknown node: {node!r}")


def loop_state(index0: int, length: int) -> dict:
    return {"index0": index0, "index": index0 + 1, "first": index0 == 0, "last": index0 == length - 1, "length": length}


def names_in(nodes: Any) -> Iterator[tuple[str, str | None]]:
    """The variables that a tree reads, each with the field it takes of them, if any."""
    if isinstance(nodes, ast.Attribute) and isinstance(nodes.value, ast.Name):
        yield nodes.value.id, nodes.attr
    elif isinstance(nodes, ast.Name):
        yield nodes.id, None
    elif isinstance(nodes, ast.AST):
        for inner in ast.iter_child_nodes(nodes):
            yield from names_in(inner)
    elif isinstance(nodes, (list, tuple)):
        for inner in nodes:
            yield from names_in(inner)
    elif not isinstance(nodes, str) and nodes is not None:
        yield from names_in(list(vars(nodes).values()))


class Template:
    """A compiled chat template.  ``controls`` are the strings that its filter ``escape`` protects."""

    def __init__(self, source: str, controls: Controls):
        self.source, self.controls = source, controls
        self.tree = parse(source)
        self.compiler = Compiler({"escape": lambda x: controls.escape(_text(x))})
        self._render = self.compiler.block(self.tree)

    def __reduce__(self):
        return Template, (self.source, self.controls)

    def render(self, messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        """One conversation as text, with the spans that are generations."""
        out = Output()
        self._render({MESSAGES: messages}, out)
        return "".join(out.parts), out.spans

    def by_turn(self) -> TurnTemplate:
        """The template cut at its loop over the messages, so that turns can be rendered apart.

        An iteration can't change what a later one sees, so this renders the same
        text.  Only the loop itself may use ``messages``.
        """
        loops = [i for i, n in enumerate(self.tree) if isinstance(n, Loop) and getattr(n.over, "id", None) == MESSAGES]
        if len(loops) != 1:
            raise TemplateError("the template needs exactly one loop over messages, outside other tags")
        before, loop, after = self.tree[: loops[0]], self.tree[loops[0]], self.tree[loops[0] + 1 :]
        if any(name == MESSAGES for name, _ in names_in([before, loop.body, after])):
            raise TemplateError("only the loop itself may use messages when turns are rendered apart")
        env: dict = {}
        head, tail = Output(), Output()
        self.compiler.block(before)(env, head)
        asked = {fld for name, fld in names_in(loop.body) if name == LOOP}
        known = dict(env)
        self.compiler.block(after)(env, tail)
        return TurnTemplate(
            "".join(head.parts), head.spans, loop.name, known, self.compiler.block(loop.body), asked, "".join(tail.parts), tail.spans
        )


@dataclass
class TurnTemplate:
    head: str
    head_spans: list[tuple[int, int]]
    name: str
    known: dict
    body: Callable[[dict, Output], None]
    loop_fields: set[str | None]
    tail: str
    tail_spans: list[tuple[int, int]]


# --- conversations -----------------------------------------------------------

# Turns as <turn>role<say>text</turn>; a model learns what the assistant says.
TURN_CONTROLS = Controls("<turn>", "<say>", "</turn>")
TURN_TEMPLATE = Template(
    """
{%- for message in messages -%}
  <turn>{{ message.role | escape }}<say>
  {%- if message.role == 'assistant' -%}
    {% generation %}{{ message.content | escape }}{% endgeneration %}
  {%- else -%}
    {{ message.content | escape }}
  {%- endif -%}
  </turn>
{%- endfor -%}
""",
    TURN_CONTROLS,
)

PIECES = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int32()), ("turn", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()),
     ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
)
HEAD, TURN, TAIL = 0, 1, 2


def format_conversations(turns: DataFrame, template: Template = TURN_TEMPLATE) -> DataFrame:
    """Conversations formatted by ``template``, in pieces: what precedes the turns, each turn, what follows.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Null roles and texts are empty, a null turn comes first, repeated
    rows are turns of their own, and rows without ``conv_id`` form one
    conversation.  The pieces of a conversation, sorted by ``part``, ``turn``,
    ``position`` and ``formatted``, make up its text; ``loss`` has the spans of a
    piece, in code points, that a model is trained on.

    Turns are rendered where they are read, so a conversation of any length is
    spread over tasks.  Only a template that asks for ``loop`` needs them
    numbered, which is done over ordered slices.
    """
    cut = template.by_turn()
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    if cut.loop_fields:
        rows = number_within_groups(rows, ["conv_id"], ["turn", "role", "text"], out="position")
        sizes = rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("size"))
        rows = spread_join(rows, sizes, "conv_id", F.col("position"))  # rows without conv_id have no size
    else:
        rows = rows.select("*", F.lit(None).cast("long").alias("position"), F.lit(None).cast("long").alias("size"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # compiled here, once per task: closures aren't sent around
        mine = template.by_turn()
        for batch in batches:
            texts, spans = [], []
            asked = zip(*[batch[c].to_pylist() for c in ("role", "text", "position", "size")], strict=True)
            for role, text, position, size in asked:
                env = mine.known | {mine.name: {"role": role, "content": text}}
                if position is not None:
                    env[LOOP] = loop_state(position - 1, size or 0)
                out = Output()
                mine.body(env, out)
                texts.append("".join(out.parts))
                spans.append([{"start": a, "end": b} for a, b in out.spans])
            part = pa.array([TURN] * len(texts), pa.int32())
            columns = [batch["conv_id"], part, batch["turn"], batch["position"], texts, spans]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t.type) if isinstance(c, list) else c for c, t in zip(columns, PIECES, strict=True)],
                schema=PIECES,
            )

    pieces = rows.mapInArrow(run, from_arrow_schema(PIECES))
    for part, text, spans in ((HEAD, cut.head, cut.head_spans), (TAIL, cut.tail, cut.tail_spans)):
        if text:
            loss = F.array(*[F.struct(F.lit(a).cast("long").alias("start"), F.lit(b).cast("long").alias("end")) for a, b in spans])
            nothing = F.lit(None).cast("long")
            pieces = pieces.unionByName(
                turns.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
                    "conv_id", F.lit(part).alias("part"), nothing.alias("turn"), nothing.alias("position"),
                    F.lit(text).alias("formatted"), loss.cast("array<struct<start:long,end:long>>").alias("loss"),
                )
            )
    return pieces


def read_turns(formatted: str, controls: Controls = TURN_CONTROLS) -> Iterator[tuple[str, str]]:
    """The role and text of every turn in a text that :data:`TURN_TEMPLATE` formatted."""
    start, say, _ = controls.strings
    role = ""
    for control, text in controls.split(formatted):
        if control == start:
            role = text
        elif control == say:
            yield role, text


class _Summary:
    """Digests of one conversation, fed piece by piece."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.said, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        self.chars += len(formatted)
        for role, text in read_turns(formatted):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        for span in loss:
            text = TURN_CONTROLS.unescape(formatted[span["start"] : span["end"]])
            self.loss_chars += len(text)
            self.learnt.update(text.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars


SUMMARY = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations with :data:`TURN_TEMPLATE`, reads them back and returns digests of each.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` the text under the loss mask.  Whoever holds the original
    turns can check with them that nothing was lost.  A conversation is read as
    a sorted stream, so its length never has to fit in memory.
    """
    pieces = format_conversations(turns)
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "position", "formatted")

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SUMMARY, strict=True)], schema=SUMMARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, text, loss in zip(*[batch[c].to_pylist() for c in ("conv_id", "formatted", "loss")], strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Summary(conv_id)
                current.add(text, loss)
            if done:
                yield table(done)
        if current is not None:
            yield table([current.row()])

    return ordered.mapInArrow(run, from_arrow_schema(SUMMARY))
