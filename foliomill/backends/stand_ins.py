"""Rule-based LLM stubs that return JSON, for running the extraction jobs offline without a model."""

import json
from collections.abc import Callable

import regex

from foliomill.backends.endpoints import Endpoint, RejectedPrompt
from foliomill.functions.prompts import CONTEXT_MARKER
from foliomill.functions.text import WHITE_SPACE

_NAME_WORD = r"\p{Lu}[\p{L}'-]*"
_NAMED_PERSON_PATTERN = regex.compile(
    rf"(?<!\p{{L}})named[{WHITE_SPACE}]+(?P<firstname>{_NAME_WORD})"
    rf"(?:[{WHITE_SPACE}]+(?P<lastname>{_NAME_WORD}))?"
)


def extract_first_person(text: str) -> dict:
    """Extract the first name match: one or two capitalized words following "named"."""
    match = _NAMED_PERSON_PATTERN.search(text)
    return match.groupdict() if match else {"firstname": None, "lastname": None}


def extract_all_people(text: str) -> dict:
    return {
        "people": [match.groupdict() for match in _NAMED_PERSON_PATTERN.finditer(text)]
    }


def extract_date_and_amount(text: str) -> dict:
    """Extract the values from the first "Date:" line and the first "Amount:" line."""
    return {
        field: values[0] if values else None
        for field, values in extract_all_dates_and_amounts(text).items()
    }


def extract_all_dates_and_amounts(text: str) -> dict:
    """Extract the value from every line that starts with "Date:" or "Amount:"."""
    return {
        "doc_date": _get_values_after_prefix(text, "Date:"),
        "amount": _get_values_after_prefix(text, "Amount:"),
    }


def _get_values_after_prefix(text: str, prefix: str) -> list[str]:
    return [
        line.removeprefix(prefix).strip(WHITE_SPACE)
        for line in text.split("\n")
        if line.startswith(prefix)
    ]


def stand_in(
    rule: Callable[[str], dict] = extract_first_person,
    max_prompt_chars: int | None = None,
) -> Endpoint:
    """Create a stub endpoint that applies ``rule`` to each prompt's context and rejects oversized prompts."""

    def respond(prompt: str) -> str | RejectedPrompt:
        if max_prompt_chars is not None and len(prompt) > max_prompt_chars:
            return RejectedPrompt("too_long")
        return json.dumps(
            rule(prompt.partition(CONTEXT_MARKER)[2]),
            ensure_ascii=False,
            separators=(",", ":"),
        )

    return Endpoint("stand-in", lambda prompts: [respond(prompt) for prompt in prompts])
