"""LLM endpoints and their batching, concurrency and retry settings."""

import json
import os
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError


class TransientError(Exception):
    """A retryable call failure. Any other exception fails the job."""


@dataclass(frozen=True)
class RejectedPrompt:
    """Returned instead of a response when the endpoint permanently rejects a prompt."""

    status: str = "refused"


@dataclass(frozen=True)
class Endpoint:
    """A named callable that maps a batch of prompts to one response each, in the same order.

    Each batch is limited to ``prompts_per_call`` prompts and, unless a single prompt is longer,
    ``chars_per_call`` characters. Cluster-wide concurrency is capped at ``calls_per_task`` times
    ``max_tasks`` calls; if ``max_tasks`` is unset, one task runs per core.

    A call that fails ``attempts`` times fails the job, so no table is written with missing names. With
    ``skip_failed_calls`` the job continues instead, and the affected rows get the status ``failed``.
    """

    name: str
    call: Callable[[list[str]], Sequence[str | RejectedPrompt]]
    prompts_per_call: int = 256
    chars_per_call: int = 500_000
    calls_per_task: int = 1
    max_tasks: int | None = None
    attempts: int = 4
    backoff_seconds: float = 1.0
    skip_failed_calls: bool = False


def chat_endpoint(
    url: str,
    model: str,
    key_variable: str | None = None,
    timeout_seconds: float = 120,
    **limits,
) -> Endpoint:
    """Create an endpoint for a hosted model that serves the chat completions API.

    ``key_variable`` names the executor environment variable that holds the API key, which keeps
    the key out of query plans and logs. ``limits`` are passed through as ``Endpoint`` fields.
    """

    def request_completion(prompt: str) -> str | RejectedPrompt:
        body = {
            "model": model,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[key_variable]}"
            )
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return json.load(response)["choices"][0]["message"]["content"] or ""
        except HTTPError as error:
            if (
                error.code in (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
                or error.code >= 500
            ):
                raise TransientError(f"status {error.code}") from error
            if error.code == HTTPStatus.REQUEST_ENTITY_TOO_LARGE:
                return RejectedPrompt("too_long")
            if error.code in (HTTPStatus.BAD_REQUEST, HTTPStatus.UNPROCESSABLE_ENTITY):
                return RejectedPrompt()
            raise
        except (OSError, HTTPException) as error:
            raise TransientError(str(error)) from error

    limits = {"prompts_per_call": 1, "calls_per_task": 8, **limits}
    return Endpoint(
        model,
        lambda prompts: [request_completion(prompt) for prompt in prompts],
        **limits,
    )
