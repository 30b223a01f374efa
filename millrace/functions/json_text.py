"""Strict JSON parsing on executors. Unlike Spark's parsers, it supports any nesting depth and preserves number literals."""

import json
import re
from collections.abc import Callable
from functools import partial
from typing import Any

_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_LITERALS = {None: "null", True: "true", False: "false"}


class RawJson(str):
    """JSON text that is serialized verbatim. In a parsed value, it represents a number literal."""


class JsonParser:
    """Parser that accepts exactly one JSON value or raises ``ValueError``. Duplicate keys keep their last value."""

    def __init__(
        self,
        parse_int: Callable[[str], Any] = RawJson,
        parse_float: Callable[[str], Any] = RawJson,
    ):
        self._decoder_with = partial(
            json.JSONDecoder, parse_int=parse_int, parse_float=parse_float
        )
        self._decoder = self._filling_in([])

    def parse(self, text: str) -> Any:
        try:
            return self._decoder.decode(text)
        except RecursionError:
            return self._parse_inside_out(text)

    def object_in(self, text: str | None) -> dict | None:
        try:
            value = self.parse(text or "")
        except ValueError:
            return None
        return value if type(value) is dict else None

    def _parse_inside_out(self, text: str) -> Any:
        """Parse containers iteratively, innermost first, using ``NaN`` (invalid JSON) as a placeholder for children."""
        parts, children, stack, offset = [], [], [], 0
        for match in _BRACKET.finditer(text):
            if match[1]:
                parts += text[offset : match.start()], " NaN "
                stack.append((parts, children))
                parts, children, offset = [], [], match.start()
            elif match[2] and stack:
                value = self._filling_in(children).decode(
                    "".join([*parts, text[offset : match.end()]])
                )
                (parts, children), offset = stack.pop(), match.end()
                children.append(value)
        if stack:
            raise ValueError("a container is never closed")
        return self._filling_in(children).decode("".join([*parts, text[offset:]]))

    def _filling_in(self, containers: list) -> json.JSONDecoder:
        pending = containers[::-1]

        def resolve_placeholder(constant: str) -> Any:
            if not pending:
                raise ValueError(f"{constant} is not JSON")
            return pending.pop()

        return self._decoder_with(parse_constant=resolve_placeholder)


def is_bigint(literal: str) -> bool:
    """Return whether a number literal has no fraction or exponent and fits in a signed 64-bit integer."""
    return bool(_INTEGER.fullmatch(literal)) and -(2**63) <= int(literal) < 2**63


def scalar_text(value: str | bool | None) -> str:
    if isinstance(value, str):
        return (
            value if type(value) is RawJson else json.encoder.encode_basestring(value)
        )
    return _LITERALS[value]


def dump(value: Any) -> str:
    """Serialize a parsed value as compact JSON, preserving key order and number literals."""
    parts, stack = [], [value]
    comma, colon = RawJson(","), RawJson(":")
    while stack:
        item = stack.pop()
        if type(item) is dict:
            tokens = [
                token
                for key, member in item.items()
                for token in (comma, key, colon, member)
            ]
            stack += reversed([RawJson("{"), *tokens[1:], RawJson("}")])
        elif type(item) is list:
            tokens = [token for element in item for token in (comma, element)]
            stack += reversed([RawJson("["), *tokens[1:], RawJson("]")])
        else:
            parts.append(scalar_text(item))
    return replace_lone_surrogates("".join(parts))


def as_text(value: Any) -> str | None:
    """Convert a parsed value for a string column. Strings stay unquoted; other non-null values are serialized as JSON."""
    return (
        None
        if value is None
        else replace_lone_surrogates(value) if type(value) is str else dump(value)
    )


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with '?', as Spark's parser does. JSON escapes allow them, but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()
