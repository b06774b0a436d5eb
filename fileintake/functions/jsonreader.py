"""Strict JSON reading without limits on depth and length, for the texts that Spark's decoder refuses.

Spark refuses texts that are no strict JSON, but also good ones nested beyond 1,000 levels or with numbers
of over 1,000 digits.  ``tokens`` reads both with a stack of its own and names the first error and its
place.  Both column functions are vectorised UDFs, built on call so that Python workers can import this module.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_SCHEMA = "struct<message:string, position:bigint, line:bigint, column:bigint>"

_SPACE = re.compile(r"[ \t\n\r]*")
_STRING = re.compile(r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"')
_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?")
_WORD = re.compile(r"true|false|null")


class JsonError(ValueError):
    def __init__(self, message: str, position: int):
        super().__init__(message)
        self.message, self.position = message, position


def tokens(text: str) -> Iterator[tuple[int, str]]:
    """The tokens of one JSON text, each with the number of arrays and objects around it; a key holds its colon."""
    inside: list[set[str] | None] = []  # per open object its keys so far, per open array None
    wanted, at = "value", 0
    while True:
        at = _SPACE.match(text, at).end()
        if at == len(text):
            if wanted == "end":
                return
            raise JsonError("The text ends too early", at)
        mark = text[at]
        closing = inside and mark == ("]" if inside[-1] is None else "}")
        if wanted == "end":
            raise JsonError("More text after the JSON value", at)
        if closing and wanted in ("comma", "first"):
            inside.pop()
            yield len(inside), mark
            at += 1
            wanted = "comma" if inside else "end"
        elif wanted == "comma":
            if mark != ",":
                raise JsonError("Expected a comma or the end of the array or object", at)
            yield len(inside), mark
            at += 1
            wanted = "next"
        elif wanted != "value" and inside[-1] is not None:
            found = _STRING.match(text, at)
            if not found:
                raise JsonError("Expected a key in double quotes", at)
            key = json.loads(found[0])
            if key in inside[-1]:
                raise JsonError(f"Repeated key {key!r}", at)
            inside[-1].add(key)
            at = _SPACE.match(text, found.end()).end()
            if text[at: at + 1] != ":":
                raise JsonError("Expected a colon after the key", at)
            yield len(inside), found[0] + ":"
            at += 1
            wanted = "value"
        elif mark in "[{":
            yield len(inside), mark
            inside.append(None if mark == "[" else set())
            at += 1
            wanted = "first"
        else:
            found = _STRING.match(text, at) or _NUMBER.match(text, at) or _WORD.match(text, at)
            if not found:
                raise JsonError("Unexpected byte-order mark" if mark == "﻿" else "Expected a JSON value", at)
            yield len(inside), found[0]
            at = found.end()
            wanted = "comma" if inside else "end"


def shortened(text: str, depth: int = 4) -> str | None:
    """The same JSON within the limits of Spark's decoder, or None if the text is no strict JSON.

    Arrays and objects inside ``depth`` others become 0, and numbers that are no 64-bit integers 0.5.
    """
    parts = []
    try:
        for around, token in tokens(text):
            if around > depth or around == depth and token in ("]", "}"):
                continue
            if around == depth and token in ("[", "{"):
                token = "0"
            elif token[0] in "-0123456789" and not (len(token) < 21 and re.fullmatch("-?[0-9]+", token) and -1 << 63 <= int(token) < 1 << 63):
                token = "0.5"
            parts.append(token)
    except JsonError:
        return None
    return "".join(parts)


def describe_error(text: str) -> dict | None:
    """Message, 0-based character position, line and column of the first error; None for strict JSON."""
    try:
        for _ in tokens(text):
            pass
    except JsonError as e:
        line = text.count("\n", 0, e.position) + 1
        return {"message": e.message, "position": e.position, "line": line, "column": e.position - text.rfind("\n", 0, e.position)}
    return None


def shorten_json(body: Column) -> Column:
    """``shortened`` of each text; NULL stays NULL."""
    return F.pandas_udf(lambda texts: texts.map(lambda t: None if t is None else shortened(t)), "string")(body)


def locate_json_error(body: Column) -> Column:
    """``describe_error`` of each text, as a struct of NULLs when there is none and for NULL."""
    def locate(texts: pd.Series) -> pd.DataFrame:
        found = [(None if t is None else describe_error(t)) or {} for t in texts]
        frame = pd.DataFrame(found, columns=["message", "position", "line", "column"])
        return frame.astype({"message": object, **{c: "Int64" for c in ("position", "line", "column")}})

    return F.pandas_udf(locate, ERROR_SCHEMA)(body)
