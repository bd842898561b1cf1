"""Rendering conversations for training from compiled chat templates.

The template language has text, ``{{ expression }}``, ``{% for name in list %}``,
``{% if %}`` / ``{% elif %}`` / ``{% else %}`` and ``{% generation %}``, which marks what
the model should learn to write.  Expressions know names, fields, quoted text,
``+``, ``==``, ``!=``, ``and``, ``or``, ``not`` and the filters ``escape`` and ``trim``; nothing else
can be reached from a template.  A template is parsed once into a syntax tree,
constants are folded, and the tree becomes Python closures.

``escape`` puts a backslash into every control string inside a text, so that only
the template itself can write one, and ``unescape`` restores the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<unk>", "<|endoftext|>")
TURNS = """{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>\
{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}\
{% else %}{{ message.text | escape }}{% endif %}<|end|>
{% endfor %}"""

_CONTROL = re.compile("|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:'([^']*)'|\"([^\"]*)\"|([A-Za-z_]\w*)|(==|!=|[.+|()]))")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip}


class _Expression:
    """Recursive descent over one expression; nodes are tuples that start with their kind."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise ValueError(f"cannot read the expression {source!r} at {source[at:]!r}")
            one, two, name, sign = found.groups()
            self.tokens.append(("text", one if one is not None else two) if name is None and sign is None else
                               ("name", name) if name else ("sign", sign))
            at = found.end()
        self.tokens.append(("end", ""))
        self.tree = self.choice()
        if self.tokens[0][0] != "end":
            raise ValueError(f"unexpected {self.tokens[0][1]!r} in the expression {source!r}")

    def take(self, *wanted: str) -> str | None:
        if self.tokens[0][0] in ("name", "sign") and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def choice(self) -> tuple:
        left = self.both()
        while self.take("or"):
            left = ("or", left, self.both())
        return left

    def both(self) -> tuple:
        left = self.negated()
        while self.take("and"):
            left = ("and", left, self.negated())
        return left

    def negated(self) -> tuple:
        if self.take("not"):
            return ("not", self.negated())
        left = self.sum()
        sign = self.take("==", "!=")
        return (sign, left, self.sum()) if sign else left

    def sum(self) -> tuple:
        left = self.value()
        while self.take("+"):
            left = ("+", left, self.value())
        return left

    def value(self) -> tuple:
        kind, text = self.tokens.pop(0)
        if kind == "text":
            node: tuple = ("text", text)
        elif kind == "name":
            node = ("name", text)
        elif text == "(":
            node = self.choice()
            if not self.take(")"):
                raise ValueError("a bracket is not closed")
        else:
            raise ValueError(f"a value is missing before {text!r}")
        while sign := self.take(".", "|"):
            kind, text = self.tokens.pop(0)
            if kind != "name" or (sign == "|" and text not in FILTERS):
                raise ValueError(f"unknown field or filter {text!r}")
            node = ("field" if sign == "." else "filter", node, text)
        return node


_APPLY = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
          "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def fold(node: tuple) -> tuple:
    """Compute every part of an expression that holds no name."""
    kind, *parts = node
    parts = [fold(p) if isinstance(p, tuple) else p for p in parts]
    known = [p[1] for p in parts if isinstance(p, tuple) and p[0] == "text"]
    if kind in _APPLY and len(known) == 2:
        return ("text", _APPLY[kind](*known))
    if kind == "not" and known:
        return ("text", not known[0])
    if kind == "filter" and known:
        return ("text", FILTERS[parts[1]](known[0]))
    return (kind, *parts)


def evaluator(node: tuple) -> Callable[[dict], object]:
    kind, *parts = node
    if kind == "text":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0], "")
    inner = evaluator(parts[0])
    if kind == "field":
        return lambda scope: (value.get(parts[1], "") if isinstance(value := inner(scope), dict) else "")
    if kind == "filter":
        return lambda scope: FILTERS[parts[1]](str(inner(scope)))
    if kind == "not":
        return lambda scope: not inner(scope)
    other, apply = evaluator(parts[1]), _APPLY[kind]
    return lambda scope: apply(inner(scope), other(scope))


def parse(template: str) -> list[tuple]:
    """The template's syntax tree: text, value, for, if and generation nodes."""
    pieces, at = [], 0
    for tag in _TAG.finditer(template):
        pieces += [("text", template[at:tag.start()]), ("value", tag[1]) if tag[2] is None else ("tag", tag[2].strip())]
        at = tag.end()
    pieces.append(("text", template[at:]))

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while pieces:
            kind, text = pieces.pop(0)
            word, _, rest = text.partition(" ")
            if kind == "tag" and word in ends:
                return nodes, text
            if kind == "value":
                kind, text = "value", fold(_Expression(text).tree)
                if text[0] == "text":
                    kind, text = "text", str(text[1])
            if kind == "text" and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + text)
            elif kind != "tag":
                nodes.append((kind, text))
            elif word == "for" and (found := re.fullmatch(r"(\w+) in (.+)", rest)):
                nodes.append(("for", found[1], fold(_Expression(found[2]).tree), block("endfor")[0]))
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            elif word == "if":
                cases, condition = [], rest
                while True:
                    body, end = block("elif", "else", "endif")
                    cases.append((fold(_Expression(condition).tree), body))
                    if end == "endif":
                        break
                    condition = end.partition(" ")[2] if end.startswith("elif") else "'else'"
                nodes.append(("if", cases))
            else:
                raise ValueError(f"unknown tag {text!r}")
        if ends:
            raise ValueError(f"{ends[-1]} is missing")
        return nodes, ""

    return block()[0]


class _Output:
    """Rendered text so far, its length, and the marked ranges."""

    def __init__(self):
        self.parts, self.size, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function that renders messages to text and the code-point ranges inside generation markers."""
    def build(nodes: list[tuple]) -> Callable[[dict, _Output], None]:
        steps = [step(node) for node in nodes]

        def run(scope: dict, out: _Output) -> None:
            for do in steps:
                do(scope, out)
        return run

    def step(node: tuple) -> Callable[[dict, _Output], None]:
        kind = node[0]
        if kind == "text":
            return lambda scope, out: out.write(node[1])
        if kind == "value":
            value = evaluator(node[1])
            return lambda scope, out: out.write(str(value(scope)))
        if kind == "for":
            items, body = evaluator(node[2]), build(node[3])

            def repeat(scope: dict, out: _Output) -> None:
                for item in items(scope) or ():
                    body({**scope, node[1]: item}, out)
            return repeat
        if kind == "if":
            cases = [(evaluator(condition), build(body)) for condition, body in node[1]]

            def choose(scope: dict, out: _Output) -> None:
                for condition, body in cases:
                    if condition(scope):
                        return body(scope, out)
            return choose
        body = build(node[1])

        def mark(scope: dict, out: _Output) -> None:
            start = out.size
            body(scope, out)
            out.spans.append((start, out.size))
        return mark

    run = build(parse(template))

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        run({"messages": messages}, out)
        return "".join(out.parts), out.spans
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation that the default template rendered."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """Render each conversation: ``conv_id``, ``formatted`` and ``loss`` (code-point ranges to learn from).

    Turns are ordered by ``turn``, then role and text; null roles and texts are
    empty, and rows that occur twice are rendered twice.
    """
    compile_template(template)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(frames) -> Iterator:
        render = compile_template(template)
        for frame in frames:
            done = [render([{"role": t["role"], "text": t["text"]} for t in turns]) for turns in frame.pop("turns")]
            frame["formatted"] = [text for text, _ in done]
            frame["loss"] = [[{"start": a, "stop": b} for a, b in spans] for _, spans in done]
            yield frame

    return grouped.mapInPandas(run, "conv_id long, formatted string, loss array<struct<start: long, stop: long>>")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back and sum them up: turns, learned text and length, with their digests."""
    from hashlib import sha256

    def run(frames) -> Iterator:
        import pandas as pd

        for frame in frames:
            rows = []
            for conversation, text, loss in zip(frame["conv_id"], frame["formatted"], frame["loss"]):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"]:s["stop"]]) for s in loss)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conversation, len(turns), sha256(said.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])

    return formatted.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
