"""Clients for models behind HTTP.

The completion and chat clients speak the protocol that vLLM, Ollama, llama.cpp and hosted
services have in common. A key is read on the executor from the environment variable that
`api_key_variable` names, so it never becomes part of a task or a log.
"""

import os
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import requests

from tickertone.functions.chat import CHATML, HEADER

_thread_local = threading.local()


@dataclass(frozen=True)
class _Endpoint:
    url: str
    model: str | None = None
    api_key_variable: str | None = None
    socket_timeout_s: float = 120.0

    def _post(self, request: dict[str, Any]) -> Any:
        if not hasattr(_thread_local, "session"):
            _thread_local.session = requests.Session()
        headers = {}
        if self.api_key_variable:
            headers["Authorization"] = (
                f"Bearer {os.environ[self.api_key_variable].strip()}"
            )
        if self.model:
            request = {"model": self.model, **request}
        response = _thread_local.session.post(
            self.url, json=request, headers=headers, timeout=self.socket_timeout_s
        )
        if response.status_code != 200:
            raise OSError(f"HTTP status {response.status_code}")
        return response.json()


class ScoringService(_Endpoint):
    """A scorer that posts `{"text": ...}` and takes the body as the verdict."""

    def __call__(self, text: str | None) -> Mapping[str, Any]:
        return self._post({"text": text})


class CompletionService(_Endpoint):
    """A language model behind a `/v1/completions` URL."""

    def __call__(self, prompt: str, *, max_tokens: int, temperature: float) -> str:
        request = {
            "prompt": prompt,
            "max_tokens": max_tokens,
            "temperature": temperature,
            "stop": [CHATML.end_marker, HEADER.end_marker],
        }
        return self._post(request)["choices"][0]["text"]


class ChatService(_Endpoint):
    """A teacher behind a `/v1/chat/completions` URL."""

    def __call__(
        self, messages: Sequence[Mapping[str, str]], *, temperature: float
    ) -> str:
        answer = self._post({"messages": list(messages), "temperature": temperature})
        return answer["choices"][0]["message"]["content"]
