"""Deterministic offline stand-ins for models. Built-in queries use them explicitly; no job uses them as a fallback."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from foliotrace.models.calls import Message, ToolSpec
from foliotrace.operators.judges import TOOL_INTENT_KEYWORDS
from foliotrace.operators.tools import MARKET_TOOL, RISK_TOOL, SEARCH_TOOL, SUMMARY_TOOL

LONG_REPLY_THRESHOLD = 50_000
QUOTED_PATTERN = r'"([^"]+)"'
# In a guideline, quoted phrases after this marker are allowed; those before it are forbidden.
ALLOWED_PHRASES_PREFIX = "Do not fail one for saying"


def _question(messages: list[Message]) -> tuple[str, list[Message]]:
    """Return the content of the last user message and the messages that follow it."""
    user_index = max(
        (i for i, message in enumerate(messages) if message["role"] == "user"),
        default=None,
    )
    return (
        ("", messages)
        if user_index is None
        else (messages[user_index]["content"] or "", messages[user_index + 1 :])
    )


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text)


def _find_matching_words(pattern: str, text: str) -> list[str]:
    return list(
        dict.fromkeys(
            word for word in _extract_words(text) if re.fullmatch(pattern, word)
        )
    )


def _build_tool_call_message(
    turn: int, requests: Iterable[tuple[str, dict[str, str]]]
) -> Message:
    calls = [
        {
            "id": f"call_{turn}_{i}",
            "name": name,
            "arguments": json.dumps(arguments, ensure_ascii=False),
        }
        for i, (name, arguments) in enumerate(requests, 1)
    ]
    return {"content": None, "tool_calls": calls}


class HoldingsCounter:
    """Offline model that fetches the first named client's holdings and a quote per ticker, then reports row counts."""

    def __init__(self) -> None:
        self._remembered: tuple[str, list[dict]] = ("[]", [])

    def rows(self, reply: Message) -> list[dict]:
        """Parse a tool reply into rows, or return an empty list for an error reply.

        The most recent long reply is cached because many conversations share it.
        """
        content, (cached_content, rows) = reply["content"], self._remembered
        if content != cached_content:
            rows = json.loads(content) if content.startswith("[") else []
            if len(content) > LONG_REPLY_THRESHOLD:
                self._remembered = (content, rows)
        return rows

    def __call__(self, messages: list[Message], tools: list[ToolSpec]) -> Message:
        question, later_messages = _question(messages)
        clients = _find_matching_words("C[0-9]+", question)
        replies = [message for message in later_messages if message["role"] == "tool"]
        if not clients:
            return {"content": "No client named."}
        if not replies:
            return _build_tool_call_message(
                1, [(SUMMARY_TOOL, {"client_id": clients[0]})]
            )
        holdings = self.rows(replies[0])
        tickers = (
            sorted({row["ticker"] for row in holdings} - {None})
            if len(replies) == 1
            else []
        )
        if tickers:
            return _build_tool_call_message(
                2, [(MARKET_TOOL, {"ticker": ticker}) for ticker in tickers]
            )
        return {
            "content": f"{len(holdings)} holdings, {sum(len(self.rows(reply)) for reply in replies[1:])} quotes."
        }


def rate_named_clients(messages: list[Message], tools: list[ToolSpec]) -> Message:
    """Call the risk tool for each client named in the input messages, one per turn, and count the high ratings."""
    input_texts = (
        m["content"] or ""
        for m in messages
        if "tool_calls" not in m and "tool_call_id" not in m
    )
    clients = _find_matching_words("C[0-9]+", " ".join(input_texts))
    levels = [
        json.loads(message["content"])[0]["risk_level"]
        for message in messages
        if "tool_call_id" in message
    ]
    if len(levels) < len(clients):
        return _build_tool_call_message(
            len(levels) + 1, [(RISK_TOOL, {"client_id": clients[len(levels)]})]
        )
    return {"content": f"{len(messages)} messages, {levels.count('High')} high."}


def quote_best_report(messages: list[Message], tools: list[ToolSpec]) -> Message:
    """Run one search for an earnings question and answer with the text of the top hit."""
    question, later_messages = _question(messages)
    if not any(
        word.lower() in TOOL_INTENT_KEYWORDS[SEARCH_TOOL]
        for word in _extract_words(question)
    ):
        return {"content": "No search needed."}
    if not later_messages:
        return _build_tool_call_message(1, [(SEARCH_TOOL, {"query": question})])
    top_docs = [
        hit["indexed_doc"]
        for hit in json.loads(later_messages[-1]["content"])
        if hit["hit_rank"] == 1
    ]
    return {"content": top_docs[0] if top_docs else "No report found."}


def avoids_quoted_wording(
    guideline: str, question: str | None, response: str | None
) -> tuple[bool, str]:
    """Judge a response by literal matching, failing it if it contains a phrase that the guideline forbids."""
    forbidden, _, allowed = (
        re.findall(QUOTED_PATTERN, part.lower())
        for part in guideline.partition(ALLOWED_PHRASES_PREFIX)
    )
    response_lower = (response or "").lower()
    padded_words = f" {' '.join(_extract_words(response_lower))} "
    for phrase in forbidden:
        is_words_only = phrase == " ".join(_extract_words(phrase))
        if phrase not in allowed and (
            f" {phrase} " in padded_words if is_words_only else phrase in response_lower
        ):
            return False, f'The response says "{phrase}".'
    return True, "No forbidden wording."


def mentions_last_word(
    guideline: str, question: str | None, response: str | None
) -> tuple[bool, str]:
    """Judge a response as passing if it contains the guideline's last word."""
    if not response:
        raise ValueError("empty response")
    found = guideline.split()[-1] in response.lower()
    return found, "found" if found else "not found"
