"""Tests for email generation with a hosted model. The endpoint, key and responses are mocked; no requests are sent."""

import io
import json
from urllib.error import HTTPError

import pytest

from repeatlens.operators.messaging import EMAIL_TEMPLATES
from repeatlens.plans.retention.queries import model_written_emails, retention_campaign
from repeatlens.sources import chat_model
from repeatlens.sources.chat_model import ChatModelWriter
from repeatlens.sources.workspace import Workspace
from tests.comparing import assert_same_rows

URL = "https://chat.example.invalid/v1/chat/completions"


def make_chat_response(content, finish_reason="stop"):
    return json.dumps(
        {"choices": [{"message": {"content": content}, "finish_reason": finish_reason}]}
    ).encode()


def make_http_error(status):
    return HTTPError(URL, status, "refused", {}, None)


def make_mock_writer(*responses, **options):
    """Return a writer whose mock endpoint replays the responses in order, and the list that records its requests."""
    requests = []

    def mock_open_url(request, timeout):
        response = responses[len(requests)]
        requests.append(request)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response)

    return (
        ChatModelWriter(
            URL, "some-model", first_wait_seconds=0, open_url=mock_open_url, **options
        ),
        requests,
    )


def test_request_includes_prompt_generation_parameters_and_api_key(monkeypatch):
    monkeypatch.setenv("MADE_UP_KEY", "not-a-real-key\n")
    writer, requests = make_mock_writer(
        make_chat_response("Olá!"), key_variable="MADE_UP_KEY"
    )
    assert writer("a prompt") == "Olá!"
    [request] = requests
    assert (request.get_method(), request.full_url) == ("POST", URL)
    assert request.unredirected_hdrs == {"Authorization": "Bearer not-a-real-key"}
    assert json.loads(request.data) == {
        "model": "some-model",
        "messages": [{"role": "user", "content": "a prompt"}],
        "temperature": 0.7,
        "max_tokens": 250,
    }
    assert "not-a-real-key" not in repr(writer)


def test_retries_transient_failures():
    writer, _ = make_mock_writer(
        make_http_error(429),
        TimeoutError(),
        make_http_error(503),
        make_chat_response("at last"),
    )
    assert writer("a prompt") == "at last"


@pytest.mark.parametrize(("status", "n_requests"), [(401, 1), (500, 4)])
def test_raises_on_non_retryable_error_or_exhausted_retries(status, n_requests):
    writer, requests = make_mock_writer(*[make_http_error(status)] * 9)
    with pytest.raises(HTTPError):
        writer("a prompt")
    assert len(requests) == n_requests


def test_rejects_truncated_response():
    writer, _ = make_mock_writer(
        make_chat_response("Dear custo", finish_reason="length")
    )
    with pytest.raises(ValueError, match="cut off at 250 tokens"):
        writer("a prompt")


def test_from_settings_reads_url_and_model_from_spark_config(spark, configure):
    assert ChatModelWriter.from_settings(spark) is None
    configure(chat_model.URL_SETTING, URL)
    configure(chat_model.MODEL_SETTING, "some-model")
    assert ChatModelWriter.from_settings(spark) == ChatModelWriter(URL, "some-model")


def test_emails_record_model_or_template_as_author(spark, small_shop):
    valid_response = make_chat_response("We are sorry.")
    score_leak_response = make_chat_response("Your score is low.")

    def mock_open_url(request, timeout):
        return io.BytesIO(
            valid_response if b"R$440.00" in request.data else score_leak_response
        )

    emails_df = model_written_emails(
        spark,
        small_shop,
        writer=ChatModelWriter(URL, "some-model", open_url=mock_open_url),
    )
    assert_same_rows(
        emails_df.select(
            "customer_unique_id", "retention_email", "written_by", "error"
        ),
        [
            ("u2", "We are sorry.", "model", None),
            (
                "u7",
                EMAIL_TEMPLATES["shipping_offer"],
                "template",
                "mentions internal figures",
            ),
        ],
    )


def test_missing_endpoint_is_reported_as_template_fallback(spark, small_shop):
    [(author, error)] = (
        model_written_emails(spark, small_shop)
        .select("written_by", "error")
        .distinct()
        .collect()
    )
    assert author == "template" and chat_model.URL_SETTING in error


def test_campaign_calls_writer_once_per_customer_and_falls_back_on_failure(
    spark, small_shop, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)

    def failing_writer(prompt):
        call_count.add(1)
        raise ConnectionError("no route")

    emails_df = retention_campaign(
        spark, small_shop, str(tmp_path), top_n=1, writer=failing_writer
    )
    assert_same_rows(
        emails_df.select("customer_unique_id", "retention_email"),
        [("u2", EMAIL_TEMPLATES["apology"])],
    )
    assert call_count.value == 1
    assert Workspace(spark, tmp_path).read_report("retention_campaign")["drafts"] == {
        "n_drafted": 1,
        "n_replaced_by_template": 1,
        "example_error": "ConnectionError: no route",
    }
