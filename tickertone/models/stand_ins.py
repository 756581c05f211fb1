"""Deterministic stub models that let every job run without a real model or network access.

Scores come from a ten-word lexicon. They exercise the data path but do not measure real sentiment.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from tickertone.functions import chat
from tickertone.functions.text import CASHTAG_PATTERN, WORD_PATTERN

BULLISH_WORDS = ("beats", "surge", "wins", "upgrade", "strong")
BEARISH_WORDS = ("misses", "bleeding", "downgrade", "lawsuit", "weak")

_WEIGHTS = dict.fromkeys(BULLISH_WORDS, 0.25) | dict.fromkeys(BEARISH_WORDS, -0.25)
_WORD = re.compile(WORD_PATTERN)
_CASHTAG = re.compile(CASHTAG_PATTERN)
_THINK_BLOCK = f"{chat.THINK_START}counted{chat.THINK_END}"


def word_score(text: str) -> float:
    """Score the text at +0.25 per bullish word and -0.25 per bearish word, clamped to [-1, 1]."""
    weights = filter(None, map(_WEIGHTS.get, _WORD.findall(text.lower())))
    return max(-1.0, min(1.0, sum(weights, 0.0)))


@dataclass(frozen=True)
class WordListScorer:
    """Stub scorer that returns a score and the first cashtag, if any, without reasoning."""

    max_chars: int | None = None

    def __call__(self, text: str | None) -> dict[str, Any]:
        _check_max_length(text, self.max_chars)
        result: dict[str, Any] = {"sentiment": word_score(text)}
        if cashtag_match := _CASHTAG.search(text):
            result["ticker"] = cashtag_match[1]
        return result


@dataclass(frozen=True)
class WordListModel:
    """Stub language model that assigns the same score to every cashtag in the user input.

    The header chat format expects a single JSON object, so it gets only the score.
    """

    max_chars: int | None = None

    def __call__(self, prompt: str, *, max_tokens: int, temperature: float) -> str:
        if prompt.endswith(chat.HEADER.opener):
            return f'{{"sentiment":{word_score(prompt):.2f}}}'
        user_turn = (
            prompt.partition(f"{chat.TURN_START}user\n{chat.INPUT_LABEL}")[2] or prompt
        )
        text = user_turn.removesuffix(f"{chat.TURN_END}\n{chat.CHATML.opener}")
        _check_max_length(text, self.max_chars)
        return _THINK_BLOCK + _format_signal_array(_score_cashtags(text))


@dataclass(frozen=True)
class WordListTeacher:
    """Stub teacher that scores each cashtag without augmenting the text. Raises if none is found."""

    def __call__(
        self, messages: Sequence[Mapping[str, str]], *, temperature: float
    ) -> str:
        text = (messages[-1]["content"] or "").removeprefix(chat.INPUT_LABEL)
        scores = _score_cashtags(text)
        if not scores:
            raise ValueError("the text names no company")
        return f"{chat.AUGMENTED_LABEL}\n{text}\n{_THINK_BLOCK}\n{_format_signal_array(scores)}"


def _check_max_length(text: str | None, max_chars: int | None) -> None:
    if text is None:
        raise ValueError("there is no text")
    if max_chars is not None and len(text) > max_chars:
        raise ValueError(f"the text is longer than {max_chars} characters")


def _score_cashtags(text: str) -> dict[str, float]:
    return dict.fromkeys(_CASHTAG.findall(text), word_score(text))


def _format_signal_array(scores: Mapping[str, float]) -> str:
    signals = (
        f'{{"ticker":"{ticker}","sentiment":{score:.2f}}}'
        for ticker, score in scores.items()
    )
    return f"[{','.join(signals)}]"
