"""Model call signatures and helpers for running a batch of calls within a task.

Models are plain callables. They are pickled and run on the executors, and Spark may retry a task, so
calls should have no side effects.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import Any, NamedTuple

# Keys: "role" and "content". Model messages may add "tool_calls", a list of {"id", "name", "arguments"}
# with JSON-encoded arguments, and "tokens", the token usage. Tool responses add "tool_call_id".
Message = dict[str, Any]
# Keys: "name", "description" and "argument", the name of the tool's single string argument.
ToolSpec = dict[str, str]

# (message history, available tools) -> next message
ChatModel = Callable[[list[Message], list[ToolSpec]], Message]
# (guideline, question, response) -> (passed, rationale)
JudgeModel = Callable[[str, str | None, str | None], tuple[bool, str]]


def model_name(model: Callable) -> str:
    """Return the name stored with results: the ``name`` of the model or its bound instance, else its Python name."""
    owner = getattr(model, "__self__", model)
    return getattr(owner, "name", None) or getattr(
        model, "__name__", type(model).__name__
    )


class CallResult(NamedTuple):
    """The outcome of one call: its ``result`` or the ``error`` it raised."""

    result: Any
    error: str | None
    started_at: datetime
    duration_ms: int


def map_with_error_capture(
    function: Callable[[Any], Any], inputs: Iterable[Any], threads: int = 1
) -> list[CallResult]:
    """Apply the function to each input, capturing exceptions per call, and return the results in input order.

    Use multiple ``threads`` to overlap network I/O when calling a remote model.
    """

    def safe_call(value: Any) -> CallResult:
        started_at = datetime.now(timezone.utc)
        timer_start = time.monotonic()
        try:
            result, error = function(value), None
        except Exception as exc:
            result, error = None, str(exc) or type(exc).__name__
        return CallResult(
            result, error, started_at, round((time.monotonic() - timer_start) * 1000)
        )

    if threads == 1:
        return [safe_call(value) for value in inputs]
    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(safe_call, inputs))
