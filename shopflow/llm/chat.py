"""Conversations as training text, by templates.

A template is text with ``{{ expression }}``, ``{% if %}`` / ``{% else %}`` / ``{% endif %}``,
``{% for message in messages %}`` / ``{% endfor %}`` and ``{% generation %}`` /
``{% endgeneration %}`` around what a model should learn to say.  Expressions know string
literals, ``message.role``, ``message.text``, ``==``, ``!=`` and ``+``; there is nothing else to
call or reach.  A template is parsed into a tree, constants are folded and every node
becomes a Python closure.

Control strings inside a role or text are broken up by a backslash after their first
character, and backslashes are doubled, so that ``unescape`` gives the text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
            "<|im_start|>", "<|im_end|>", "<|endoftext|>")
TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role }}" + TEXT
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    + "{% else %}{{ message.text }}{% endif %}" + END + "{% endfor %}")

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_WORDS = re.compile(r"\s*('[^']*'|\"[^\"]*\"|==|!=|\+|[A-Za-z_][\w.]*|\S)")
_CONTROL = re.compile("(?=%s)(.)" % "|".join(map(re.escape, CONTROLS)))
_ESCAPED = re.compile(r"\\(\\?)")

Message = dict[str, str]
Piece = tuple[str, bool]  # text, and whether the model should learn it


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _parse_expression(source: str) -> tuple:
    """A tree of ("text", value), ("field", name), ("==" | "!=" | "+", left, right)."""
    words = _WORDS.findall(source)

    def value() -> tuple:
        word = words.pop(0) if words else ""
        if word[:1] in ("'", '"') and len(word) > 1:
            return "text", word[1:-1]
        if word in ("message.role", "message.text"):
            return "field", word.partition(".")[2]
        raise ValueError(f"not allowed in a template: {word or 'nothing'!r}")

    def joined() -> tuple:
        left = value()
        while words[:1] == ["+"]:
            words.pop(0)
            left = "+", left, value()
        return left

    tree = joined()
    if words[:1] in (["=="], ["!="]):
        tree = words.pop(0), tree, joined()
    if words:
        raise ValueError(f"not allowed in a template: {words[0]!r}")
    return tree


def parse(template: str) -> list[tuple]:
    """The template's syntax tree: a list of nodes."""
    parts = [p for p in _TAGS.split(template) if p]

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("show", _parse_expression(part[2:-2])))
            elif not part.startswith("{%"):
                nodes.append(("show", ("text", part)))
            else:
                tag = " ".join(part[2:-2].split())
                if tag in ends:
                    return nodes, tag
                if tag == "for message in messages":
                    nodes.append(("for", block(("endfor",))[0]))
                elif tag == "generation":
                    nodes.append(("generation", block(("endgeneration",))[0]))
                elif tag.startswith("if "):
                    then, end = block(("else", "endif"))
                    nodes.append(("if", _parse_expression(tag[3:]), then,
                                  block(("endif",))[0] if end == "else" else []))
                else:
                    raise ValueError(f"unknown or misplaced tag: {tag!r}")
        if ends:
            raise ValueError(f"missing {ends[-1]!r}")
        return nodes, ""

    return block(())[0]


def fold(node: tuple) -> tuple:
    """An expression with its constant parts worked out."""
    if node[0] in ("text", "field"):
        return node
    sign, left, right = node[0], fold(node[1]), fold(node[2])
    if left[0] == right[0] == "text":
        a, b = left[1], right[1]
        return "text", a + b if sign == "+" else "true" if (a == b) == (sign == "==") else ""
    return sign, left, right


def _expression(node: tuple, escaped: bool) -> Callable[[Message], str]:
    kind = node[0]
    if kind == "text":
        return lambda message: node[1]
    if kind == "field":
        name = node[1]
        return (lambda message: escape(message[name])) if escaped else (lambda message: message[name])
    left, right = (_expression(n, escaped and kind == "+") for n in node[1:])
    if kind == "+":
        return lambda message: left(message) + right(message)
    return lambda message: "true" if (left(message) == right(message)) == (kind == "==") else ""


def _closures(nodes: list[tuple], learn: bool = False) -> Callable[..., Iterator[Piece]]:
    steps = []
    for node in nodes:
        if node[0] == "show":
            show = _expression(fold(node[1]), True)
            steps.append(lambda messages, message, show=show: ((show(message), learn),))
        elif node[0] == "generation":
            steps.append(_closures(node[1], True))
        elif node[0] == "for":
            body = _closures(node[1], learn)
            steps.append(lambda messages, message, body=body: (
                piece for m in messages for piece in body((), m)))
        else:
            test = fold(node[1])
            then, other = _closures(node[2], learn), _closures(node[3], learn)
            if test[0] == "text":
                steps.append(then if test[1] else other)
            else:
                check = _expression(test, False)
                steps.append(lambda messages, message, check=check, then=then, other=other: (
                    then if check(message) else other)(messages, message))
    return lambda messages, message: (p for step in steps for p in step(messages, message))


def compile_template(template: str) -> Callable[[Iterable[Message]], tuple[str, list[int]]]:
    """A function from messages to their text and the bounds of what to learn.

    The bounds are a flat list of starts and ends, in code points.
    """
    pieces = _closures(parse(template))

    def render(messages: Iterable[Message]) -> tuple[str, list[int]]:
        texts, bounds, at = [], [], 0
        for text, learn in pieces(messages, {"role": "", "text": ""}):
            if learn:
                bounds += [at, at + len(text)]
            texts.append(text)
            at += len(text)
        return "".join(texts), bounds

    return render


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``learn`` (bounds of spans) for every conversation.

    Turns go in order of ``turn``, null first, and of role and text where that repeats;
    repeated rows are formatted as often as they occur.  Null roles and texts are empty.
    Conversations are rendered one at a time from sorted partitions.
    """
    compile_template(template)  # a wrong template fails here

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        rendered = ((conv_id, *render({"role": r or "", "text": t or ""} for _, r, t in own))
                    for conv_id, own in groupby(rows, key=lambda row: row[0]))
        for some in batched(rendered, 100):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*some), kinds)],
                ["conv_id", "formatted", "learn"])

    kinds = pa.int64(), pa.string(), pa.list_(pa.int64())
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    texts = ordered.selectExpr("cast(conv_id as long) conv_id", "role", "text")
    return texts.mapInArrow(render_all, "conv_id long, formatted string, learn array<long>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation formatted by ``TEMPLATE``."""
    turns = (turn.partition(TEXT) for turn in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text.removesuffix(END))) for role, _, text in turns]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all formatted conversations, read back from the formatted text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, learn in zip(*(c.to_pylist() for c in batch.columns)):
                read = read_turns(text)
                said = "".join(f"{role}\n{said}\n" for role, said in read)
                loss = "".join(unescape(text[a:b]) for a, b in zip(learn[::2], learn[1::2]))
                rows.append((conv_id, len(read), hashlib.sha256(said.encode()).hexdigest(),
                             len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")
    names = [field.split()[0] for field in schema.split(", ")]
    return format_conversations(turns).mapInArrow(digest, schema)
