"""Tests for the HTTP client using a stub transport. API keys, URLs and chat turns are synthetic."""

import json
from urllib.error import HTTPError

import pytest

from foliotrace.models.hosted import HostedModel
from tests.support import settings


def make_stub_model(*responses, **options):
    """Return a model that replays ``responses`` in order, and the list that records its requests."""
    pending, requests = list(responses), []

    def fake_send(request, timeout):
        requests.append(request)
        response = pending.pop(0)
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "refused", None, None)
        return json.dumps(response).encode()

    return (
        HostedModel(
            "https://models.invalid/v1/",
            "small",
            pause_seconds=0,
            send=fake_send,
            **options
        ),
        requests,
    )


def make_chat_response(**message):
    return {"choices": [{"message": message}]}


def test_tool_calls_round_trip(monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    call = {"id": "1", "name": "get_market_data", "arguments": '{"ticker":"TEC"}'}
    call_payload = {
        "id": "1",
        "type": "function",
        "function": {"name": call["name"], "arguments": call["arguments"]},
    }
    model, requests = make_stub_model(
        make_chat_response(content=None, tool_calls=[call_payload]),
        key_variable="MODEL_KEY",
    )
    tool_specs = [
        {"name": call["name"], "argument": "ticker", "description": "Quotes."}
    ]
    assert model.chat(
        [{"role": "assistant", "content": None, "tool_calls": [call]}], tool_specs
    )["tool_calls"] == [call]
    body = json.loads(requests[0].data)
    assert requests[0].full_url == "https://models.invalid/v1/chat/completions"
    assert requests[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert body["messages"][0]["tool_calls"] == [call_payload]
    assert body["tools"][0]["function"]["parameters"]["required"] == ["ticker"]


def test_returns_token_usage_when_reported():
    model, _ = make_stub_model(
        {**make_chat_response(content="Hi."), "usage": {"total_tokens": 12}},
        make_chat_response(content="Hi."),
    )
    assert [model.chat([], [])["tokens"] for _ in range(2)] == [12, None]


def test_judge_parses_embedded_verdict_and_raises_if_missing():
    model, _ = make_stub_model(
        make_chat_response(content='Sure: {"passed": false, "rationale": "Rude."}'),
        make_chat_response(content="Maybe."),
    )
    assert model.judge("Be kind", "?", "No.") == (False, "Rude.")
    with pytest.raises(ValueError, match="no verdict"):
        model.judge("Be kind", "?", "No.")


def test_retries_only_transient_errors():
    embedding_response = {
        "data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]
    }
    assert make_stub_model(429, 503, embedding_response)[0].encode(["a", "b"]) == [
        [1.0],
        [2.0],
    ]
    for responses, n_requests in [((401, embedding_response), 1), ((500,) * 9, 4)]:
        model, requests = make_stub_model(*responses)
        with pytest.raises(HTTPError):
            model.encode(["a"])
        assert len(requests) == n_requests


def test_model_is_configured_from_session_settings(spark):
    assert HostedModel.from_settings(spark, "chat") is None
    with settings(
        spark,
        {
            "spark.foliotrace.chat.url": "https://models.invalid",
            "spark.foliotrace.chat.model": "small",
        },
    ):
        assert HostedModel.from_settings(spark, "chat") == HostedModel(
            "https://models.invalid", "small"
        )
