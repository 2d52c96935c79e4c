"""Reference model reply parsing using Python's JSON decoder, and a procedural version of the stub model's regex."""

import json
import re
from itertools import takewhile
from unicodedata import category

WHITESPACE = " \t\r\n\f"


def _parse_leading_object(text):
    """Return the leading JSON object's top-level key-value pairs in order, or None if there is no valid object."""

    def to_double_quoted(match):
        if match[0][0] == '"':
            return match[0]
        return '"' + match[0][1:-1].replace("\\'", "'").replace('"', '\\"') + '"'

    objects = []
    decoder = json.JSONDecoder(
        object_pairs_hook=lambda pairs: objects.append(pairs) or dict(pairs)
    )
    try:
        decoder.raw_decode(
            re.sub(r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'""", to_double_quoted, text)
        )
    except ValueError:
        return None
    return objects[-1] if text[0] == "{" else None


def parse(reply):
    """Parse a model reply into ``(outcome, firstname, lastname)``."""
    text = (reply or "").strip(WHITESPACE)
    pairs = _parse_leading_object(text)
    if pairs is None:
        return "corrupt" if text else "blank", None, None
    values = [dict(pairs).get(key) for key in ("firstname", "lastname")]
    to_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    return "parsed", *[
        value if isinstance(value, str | None) else to_json(value) for value in values
    ]


def repair(reply):
    pairs = _parse_leading_object("".join((reply or "").partition("{")[1:])) or []
    values = [
        {key.lower(): value for key, value in pairs}.get(key)
        for key in ("firstname", "lastname")
    ]
    values = [
        value[0] if value and isinstance(value, list) else value for value in values
    ]
    return tuple(
        value.strip(WHITESPACE) or None if isinstance(value, str) else None
        for value in values
    )


def extract_introduced_name(text):
    def take_capitalized_word(remainder):
        stripped = remainder.lstrip(WHITESPACE)
        if stripped == remainder or not stripped or category(stripped[0]) != "Lu":
            return None, ""
        word = "".join(takewhile(lambda char: char.isalpha() or char in "'-", stripped))
        return word, stripped[len(word) :]

    for match in re.finditer("named", text):
        firstname, remainder = take_capitalized_word(text[match.end() :])
        if firstname and not text[: match.start()][-1:].isalpha():
            return firstname, take_capitalized_word(remainder)[0]
    return None, None
