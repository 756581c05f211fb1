"""Protocols for user-supplied models. Any picklable callable with a matching signature works."""

import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, Protocol


class Scorer(Protocol):
    """Scores one text and returns any of `ticker`, `sentiment` and `reasoning`."""

    def __call__(self, text: str | None, /) -> Mapping[str, Any]: ...


class LanguageModel(Protocol):
    """Generates a completion for one rendered chat prompt."""

    def __call__(
        self, prompt: str, /, *, max_tokens: int, temperature: float
    ) -> str: ...


class Teacher(Protocol):
    """Generates a response to a list of chat messages, each with a `role` and `content`."""

    def __call__(
        self, messages: Sequence[Mapping[str, str]], /, *, temperature: float
    ) -> str: ...


class NewsFetcher(Protocol):
    """Fetches a ticker's current articles, with `uuid`, `title`, `publish_time` and `publisher`."""

    def __call__(self, ticker: str, /) -> Iterable[Mapping[str, Any]]: ...


class PriceFetcher(Protocol):
    """Fetches a ticker's latest daily bars, with `trade_date` and `close_price`."""

    def __call__(self, ticker: str, /) -> Iterable[Mapping[str, Any]]: ...


_model_cache: dict[str, Callable] = {}
_model_cache_lock = threading.Lock()


class LazyWorkerModel:
    """A proxy for a model that cannot be serialized with a task due to its size or native state.

    Only `load` is sent to executors. Each Python worker calls it once and caches the model for
    later tasks. Loading happens during task deserialization, so a model that cannot be loaded
    fails the job instead of marking every row as a failed call.
    """

    def __init__(self, load: Callable[[], Callable]):
        self._key = uuid.uuid4().hex
        self._load = load

    def __call__(self, *args: Any, **kwargs: Any) -> Any:
        return _load_once(self._key, self._load)(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return _load_once, (self._key, self._load)


def _load_once(key: str, load: Callable[[], Callable]) -> Callable:
    with _model_cache_lock:
        if key not in _model_cache:
            _model_cache[key] = load()
        return _model_cache[key]
