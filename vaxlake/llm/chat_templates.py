"""A small template language for conversations, compiled to Python closures.

Templates know ``{{ value }}``, ``{% for %}``, ``{% if %}``, ``{% set %}``, comments ``{# #}`` and
``{% generation %}``, which marks what a model is trained to say. A ``-`` inside a tag strips the
white space beside it. The language is a sandbox: it has no calls, reads only keys of mappings and
items of sequences, and knows no filters but those in ``FILTERS`` and ``escape``.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

Piece = tuple[str, bool]
Scope = dict[str, Any]

TAG = re.compile(r"\{([{%#])(-?)(.*?)(-?)[}%#]\}", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:(\d+)|('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|([A-Za-z_]\w*)|(==|!=|<=|>=|[-+~<>|.()\[\],]))""", re.DOTALL)
LITERAL = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template's text is not in the language."""


# ---------------------------------------------------------------- syntax tree

@dataclass
class Const:
    value: Any


@dataclass
class Name:
    name: str


@dataclass
class Apply:
    """``call`` on the values of ``parts``; it has no side effects."""

    call: Callable
    parts: list


@dataclass
class Choice:
    """``and`` and ``or``: the right side counts only if the left one is ``wanted``."""

    wanted: bool
    left: Any
    right: Any


@dataclass
class Output:
    value: Any


@dataclass
class Branch:
    test: Any
    then: list
    other: list


@dataclass
class Loop:
    name: str
    items: Any
    body: list


@dataclass
class Assign:
    name: str
    value: Any


@dataclass
class Generation:
    body: list


# ---------------------------------------------------------------- values

def shown(value: Any) -> str:
    return "" if value is None else str(value)


def item(value: Any, key: Any) -> Any:
    """An entry of a mapping, sequence or string; None if there is none. Never an attribute."""
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, Sequence) and isinstance(key, int) and -len(value) <= key < len(value):
        return value[key]
    return None


FILTERS: dict[str, Callable] = {
    "trim": lambda v: shown(v).strip(),
    "upper": lambda v: shown(v).upper(),
    "lower": lambda v: shown(v).lower(),
    "capitalize": lambda v: shown(v).capitalize(),
    "replace": lambda v, old, new: shown(v).replace(shown(old), shown(new)),
    "default": lambda v, other: other if v is None else v,
    "length": lambda v: len(v or ()),
}
COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "in": lambda a, b: a in (b or ())}
JOIN = {"+": operator.add, "-": operator.sub, "~": lambda a, b: shown(a) + shown(b)}


class Escape:
    """Reversible escapes, so that a text can't hold one of the ``controls`` that give a format its structure.

    A backslash, and the first letter of each control string, become a backslash, the letter's
    code in hexadecimal, and a semicolon.
    """

    def __init__(self, controls: Sequence[str]):
        if any(not c or "\\" in c or c[0] in "0123456789abcdef;" for c in controls):
            raise ValueError("control strings must not be empty, hold a backslash or begin like a part of an escape")
        starts = "|".join(re.escape(c) for c in controls)
        self.pattern = re.compile(rf"\\|(?={starts})." if starts else r"\\", re.DOTALL)

    def __call__(self, value: Any) -> str:
        return self.pattern.sub(lambda m: f"\\{ord(m[0]):x};", shown(value))


def unescape(text: str) -> str:
    """What ``Escape`` was given."""
    return re.sub(r"\\([0-9a-f]+);", lambda m: chr(int(m[1], 16)), text) if "\\" in text else text


# ---------------------------------------------------------------- parser

class Expression:
    """Parser of one expression; a call's result is a tree in which constant parts are folded."""

    def __init__(self, text: str, filters: Mapping[str, Callable]):
        self.text, self.filters, self.tokens, at = text, filters, [], 0
        while text[at:].strip():
            found = TOKEN.match(text, at)
            if not found:
                raise TemplateError(f"unknown symbol in {text.strip()!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.tokens.append((0, ""))
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        kind, word = self.tokens[self.at]
        if kind > 2 and word in wanted:
            self.at += 1
            return word
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} expected in {self.text.strip()!r}")

    def name(self) -> str:
        kind, word = self.tokens[self.at]
        if kind != 3:
            raise TemplateError(f"a name expected in {self.text.strip()!r}")
        self.at += 1
        return word

    def whole(self) -> Any:
        tree = self.choice()
        if self.tokens[self.at][0]:
            raise TemplateError(f"{self.tokens[self.at][1]!r} not expected in {self.text.strip()!r}")
        return tree

    def choice(self, words: tuple[str, ...] = ("or", "and")) -> Any:
        below = (lambda: self.choice(words[1:])) if len(words) > 1 else self.negation
        left = below()
        while self.take(words[0]):
            right, wanted = below(), words[0] == "and"
            if isinstance(left, Const):
                left = right if bool(left.value) == wanted else left
            else:
                left = Choice(wanted, left, right)
        return left

    def negation(self) -> Any:
        if self.take("not"):
            return fold(operator.not_, self.negation())
        left = self.sum()
        while word := self.take(*COMPARE):
            left = fold(COMPARE[word], left, self.sum())
        return left

    def sum(self) -> Any:
        left = self.value()
        while word := self.take(*JOIN):
            left = fold(JOIN[word], left, self.value())
        return left

    def value(self) -> Any:
        kind, word = self.tokens[self.at]
        if self.take("("):
            tree = self.choice()
            self.need(")")
        elif self.take("-"):
            tree = fold(operator.neg, self.value())
        elif kind in (1, 2, 3):
            self.at += 1
            if kind == 3 and word not in LITERAL:
                tree = Name(word)
            else:
                tree = Const(int(word) if kind == 1 else LITERAL[word] if kind == 3 else string(word))
        else:
            raise TemplateError(f"a value expected in {self.text.strip()!r}")
        while mark := self.take(".", "[", "|"):
            if mark == ".":
                tree = fold(item, tree, Const(self.name()))
            elif mark == "[":
                tree = fold(item, tree, self.choice())
                self.need("]")
            else:
                name, more = self.name(), []
                if name not in self.filters:
                    raise TemplateError(f"no filter {name!r}")
                if self.take("("):
                    more.append(self.choice())
                    while self.take(","):
                        more.append(self.choice())
                    self.need(")")
                tree = fold(self.filters[name], tree, *more)
        return tree


def string(word: str) -> str:
    """The text that a quoted literal stands for."""
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), word[1:-1], flags=re.DOTALL)


def fold(call: Callable, *parts: Any) -> Any:
    """``call`` on ``parts``, computed at once if all of them are constant."""
    if all(isinstance(p, Const) for p in parts):
        try:
            return Const(call(*(p.value for p in parts)))
        except TypeError as e:
            raise TemplateError(str(e)) from e
    return Apply(call, list(parts))


def parse(source: str, filters: Mapping[str, Callable]) -> list:
    """The statements of a template, without branches that never run."""
    parts, at, strip = [], 0, False
    for tag in TAG.finditer(source):
        text = source[at : tag.start()]
        text = text.lstrip() if strip else text
        parts.append(("text", text.rstrip() if tag[2] else text))
        if tag[1] != "#":
            parts.append(("value" if tag[1] == "{" else "tag", tag[3]))
        at, strip = tag.end(), bool(tag[4])
    parts.append(("text", source[at:].lstrip() if strip else source[at:]))
    parts.reverse()

    def expression(text: str) -> Any:
        return Expression(text, filters).whole()

    def block(*ends: str) -> tuple[list, str]:
        """Statements up to one of the tags ``ends``, and that tag's text."""
        out: list = []
        while parts:
            kind, text = parts.pop()
            if kind == "text":
                add(out, Output(Const(text)))
                continue
            if kind == "value":
                add(out, Output(expression(text)))
                continue
            word, _, rest = text.strip().partition(" ")
            if word in ends:
                return out, text.strip()
            if word == "if":
                out += branch(rest)
            elif word == "for":
                name, found, items = rest.partition(" in ")
                if not found or not name.strip().isidentifier():
                    raise TemplateError(f"for NAME in VALUE expected, not {text.strip()!r}")
                out.append(Loop(name.strip(), expression(items), block("endfor")[0]))
            elif word == "set":
                name, found, value = rest.partition("=")
                if not found or not name.strip().isidentifier():
                    raise TemplateError(f"set NAME = VALUE expected, not {text.strip()!r}")
                out.append(Assign(name.strip(), expression(value)))
            elif word == "generation":
                out.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"{text.strip()!r} not expected")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return out, ""

    def branch(test: str) -> list:
        test = expression(test)
        then, end = block("elif", "else", "endif")
        other = branch(end[4:]) if end.startswith("elif") else block("endif")[0] if end == "else" else []
        if isinstance(test, Const):
            return then if test.value else other
        return [Branch(test, then, other)]

    return block()[0]


def add(out: list, step: Output) -> None:
    """Append ``step``, joined to a constant text before it."""
    if isinstance(step.value, Const):
        text = shown(step.value.value)
        if out and isinstance(out[-1], Output) and isinstance(out[-1].value, Const):
            text = out.pop().value.value + text
        if text:
            out.append(Output(Const(text)))
    else:
        out.append(step)


# ---------------------------------------------------------------- closures

def value_of(tree: Any) -> Callable[[Scope], Any]:
    """A closure that computes an expression in a scope."""
    match tree:
        case Const(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Choice(wanted, left, right):
            first, second = value_of(left), value_of(right)
            return lambda scope: second(scope) if bool(got := first(scope)) == wanted else got
        case Apply(call, [one]):
            only = value_of(one)
            return lambda scope: call(only(scope))
        case Apply(call, [one, Const(value)]):
            only = value_of(one)
            return lambda scope: call(only(scope), value)
        case Apply(call, parts):
            values = [value_of(p) for p in parts]
            return lambda scope: call(*(v(scope) for v in values))
    raise TypeError(tree)


def steps(trees: list) -> Callable[[Scope, bool], Iterator[Piece]]:
    """A closure that runs statements in a scope and yields texts, each with whether it is marked."""
    runs = [step(t) for t in trees]
    if len(runs) == 1:
        return runs[0]

    def run(scope: Scope, marked: bool) -> Iterator[Piece]:
        for r in runs:
            yield from r(scope, marked)

    return run


def step(tree: Any) -> Callable[[Scope, bool], Iterator[Piece]]:
    match tree:
        case Output(Const(value)):
            return lambda scope, marked: iter(((value, marked),))
        case Output(value):
            get = value_of(value)
            return lambda scope, marked: iter(((shown(get(scope)), marked),))
        case Generation(body):
            inner = steps(body)
            return lambda scope, marked: inner(scope, True)
        case Branch(test, then, other):
            check, yes, no = value_of(test), steps(then), steps(other)
            return lambda scope, marked: (yes if check(scope) else no)(scope, marked)
        case Assign(name, value):
            get = value_of(value)

            def assign(scope: Scope, marked: bool) -> Iterator[Piece]:
                scope[name] = get(scope)
                return iter(())

            return assign
        case Loop(name, items, body):
            source, inner = value_of(items), steps(body)

            def loop(scope: Scope, marked: bool) -> Iterator[Piece]:
                left = iter(source(scope) or ())
                now, own, index = next(left, left), dict(scope), 0
                while now is not left:
                    after = next(left, left)
                    own[name] = now
                    own["loop"] = {"index0": index, "index": index + 1, "first": not index, "last": after is left}
                    yield from inner(own, marked)
                    now, index = after, index + 1

            return loop
    raise TypeError(tree)


def uses(tree: Any, name: str) -> int:
    """How many times a tree reads variable ``name``."""
    if isinstance(tree, Name):
        return int(tree.name == name)
    parts = tree if isinstance(tree, list) else vars(tree).values() if hasattr(tree, "__dataclass_fields__") else ()
    return sum(uses(p, name) for p in parts)


@dataclass
class Template:
    """A compiled template. Strings in ``controls`` are those that its filter ``escape`` keeps out of texts."""

    source: str
    controls: tuple[str, ...] = ()
    #: Whether turns can be handed over one by one, as the template only loops over them once.
    streams: bool = field(init=False)

    def __post_init__(self):
        tree = parse(self.source, FILTERS | {"escape": Escape(self.controls)})
        self.streams = uses(tree, "turns") == 1 and any(isinstance(t, Loop) and t.items == Name("turns") for t in tree)
        self._run = steps(tree)

    def render(self, turns: Iterable[Mapping[str, Any]], **names: Any) -> Iterator[Piece]:
        """The conversation's text in pieces, each with whether a generation block holds it."""
        return self._run({**names, "turns": turns if self.streams else list(turns)}, False)
