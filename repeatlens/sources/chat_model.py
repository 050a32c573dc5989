"""Text generation client for a hosted language model with a chat-completions API."""

import json
import os
import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import IO
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

URL_SETTING = "spark.repeatlens.chat.url"
MODEL_SETTING = "spark.repeatlens.chat.model"
API_KEY_ENV_VAR_SETTING = "spark.repeatlens.chat.keyVariable"

# HTTP status codes that indicate a transient, retryable failure.
_TRANSIENT_STATUSES = {408, 429, 500, 502, 503, 504}


@dataclass(frozen=True)
class ChatModelWriter:
    """Generates an email by posting a prompt to the chat-completions endpoint at ``url``.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it never appears
    in a query plan, serialized task or event log. Transient failures are retried with exponential backoff.
    """

    url: str
    model: str
    key_variable: str | None = None
    temperature: float = 0.7
    max_tokens: int = 250
    timeout_seconds: float = 60.0
    retries: int = 3
    first_wait_seconds: float = 2.0
    open_url: Callable[..., IO[bytes]] = urlopen

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "ChatModelWriter | None":
        """Create a writer from the session config, or return None if no endpoint is configured."""
        url = spark.conf.get(URL_SETTING, None)
        return (
            cls(
                url,
                spark.conf.get(MODEL_SETTING),
                spark.conf.get(API_KEY_ENV_VAR_SETTING, None),
            )
            if url
            else None
        )

    def __call__(self, prompt: str) -> str:
        choice = self._post(self._request(prompt))["choices"][0]
        if choice.get("finish_reason") == "length":
            raise ValueError(f"the reply was cut off at {self.max_tokens} tokens")
        return choice["message"]["content"]

    def _request(self, prompt: str) -> Request:
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
        }
        headers = {"Content-Type": "application/json", "User-Agent": "repeatlens"}
        request = Request(self.url, json.dumps(body).encode(), headers)
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable].strip()}"
            )
        return request

    def _post(self, request: Request, retry_count: int = 0) -> dict:
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return json.load(response)
        except OSError as error:
            is_permanent = (
                isinstance(error, HTTPError) and error.code not in _TRANSIENT_STATUSES
            )
            if is_permanent or retry_count == self.retries:
                raise
        # Add jitter so that tasks that failed together do not all retry at the same time.
        time.sleep(self.first_wait_seconds * 2**retry_count * random.uniform(0.5, 1.5))
        return self._post(request, retry_count + 1)
