"""Test doubles for models and providers, pickled by value so they can run on the workers."""

import json
import re
import sys
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Spy:
    """Wraps a model and records its calls to a file, since they run in other processes."""

    model: Callable
    folder: Path

    def __call__(self, request, **options):
        with open(self.folder / "calls.jsonl", "a") as log_file:
            log_file.write(
                json.dumps({"request": request, "time": time.time(), **options}) + "\n"
            )
        return self.model(request, **options)

    def noted(self, field: str = "request") -> list:
        log_path = self.folder / "calls.jsonl"
        lines = log_path.read_text().splitlines() if log_path.exists() else []
        return [json.loads(line)[field] for line in lines]


def list_news(ticker: str) -> list[dict]:
    if ticker == "DOWN":
        raise ConnectionError("the provider is down")
    if ticker == "QUIET":
        return []
    ticker_article = {
        "uuid": f"{ticker}-article",
        "title": "beats",
        "publish_time": 1_728_000_000,
    }
    return [
        ticker_article,
        {"uuid": "shared-article", "title": "weak", "publisher": "Wire", "views": 3},
    ]


def list_prices(ticker: str) -> list[dict]:
    if ticker != "AAA":
        raise ConnectionError("there are no prices")
    return [
        {"trade_date": date(2024, 10, 1), "close_price": 100},
        {"trade_date": date(2024, 10, 2), "close_price": 102.5},
    ]


def unreachable(request, **options):
    raise ConnectionError("the model is down")


def gloomy_model(prompt: str, **options) -> str:
    return (
        '<think>all is lost</think>[{"ticker":"DOOM","sentiment":-1,"reasoning":"r"}]'
    )


def obedient_teacher(messages: list[dict], **options) -> str:
    """Append the competitor named in the instruction and return a neutral signal per cashtag."""
    instruction, text = (
        message["content"].removeprefix("Input: ") for message in messages
    )
    text += "".join(
        f" So does {cashtag}." for cashtag in re.findall(r"\$[A-Z]+", instruction)
    )
    signals = [
        {"ticker": ticker, "sentiment": 0}
        for ticker in re.findall(r"\$([A-Z]{1,5})", text)
    ]
    return f"[Augmented Text]\n{text}\n<think>as told</think>\n{json.dumps(signals)}"
