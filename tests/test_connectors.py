"""Tests for the Kafka, Elasticsearch and model service connectors, using in-process fakes.

The URLs and API key are dummy values. No test connects to an external service.
"""

import json
import os
import pickle

import pytest
import requests
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import at, create_df, make_message, values
from tickertone.models.remote import ChatService, CompletionService, ScoringService
from tickertone.models.settings import STUB_BACKEND, configured_backend
from tickertone.models.stand_ins import WordListScorer
from tickertone.operators.calls import CallPolicy
from tickertone.plans import scoring
from tickertone.session import overridden
from tickertone.sources.index import open_index
from tickertone.sources.topics import open_topic, read_messages

KAFKA_URL = "kafka://one.example:9092,two.example:9092/posts"
KAFKA_OPTIONS = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}
URL = "https://models.example/v1"


class FakeConnector:
    """Fake Spark reader or writer that intercepts `format` and the calls chained after it."""

    def __init__(self, monkeypatch, *classes: type):
        for cls in classes:
            monkeypatch.setattr(
                cls, "format", lambda instance, name: self._open(instance, name)
            )

    def _open(self, reader_or_writer, name: str):
        self.name, self.given = name, {}
        if isinstance(reader_or_writer, DataFrameWriter):
            self.rows = reader_or_writer._df
        return self

    def options(self, **options):
        self.given.update(options)
        return self

    def mode(self, mode: str):
        return self.options(mode=mode)

    def load(self):
        return self.rows

    def save(self) -> None:
        self.saved = self.rows.toArrow().to_pylist()


def test_kafka_messages_are_published_without_key(spark, monkeypatch):
    kafka = FakeConnector(monkeypatch, DataFrameWriter)
    open_topic(spark, KAFKA_URL).publish(create_df(spark, "payload binary", [(b"{}",)]))
    assert (kafka.name, kafka.given) == ("kafka", {**KAFKA_OPTIONS, "topic": "posts"})
    assert kafka.saved == [{"value": b"{}"}]


def test_kafka_message_id_combines_partition_and_offset(spark, folder, monkeypatch):
    kafka = FakeConnector(monkeypatch, DataFrameReader, DataStreamReader)
    schema = "partition int, offset long, timestamp timestamp, value binary"
    kafka.rows = create_df(spark, schema, [(0, 5, at(), b"a"), (1, 5, at(), b"b")])
    expected = [(5, at(), b"a"), ((1 << 48) + 5, at(), b"b")]
    assert values(read_messages(spark, KAFKA_URL)) == expected
    assert values(open_topic(spark, KAFKA_URL).subscribe(folder)) == expected
    expected_options = {
        **KAFKA_OPTIONS,
        "subscribe": "posts",
        "startingOffsets": "latest",
    }
    assert expected_options.items() <= kafka.given.items()


def test_elasticsearch_documents_include_id_and_timestamp(spark, monkeypatch):
    messages_df = create_df(spark, "post_messages", [make_message(7, "$AAA wins")])
    elasticsearch = FakeConnector(monkeypatch, DataFrameWriter)
    index = open_index(spark, "es://search.example:9200/signals")
    index.append(scoring.live_verdicts(messages_df, WordListScorer()))
    assert elasticsearch.given == {
        "mode": "append",
        "es.nodes": "search.example:9200",
        "es.resource": "signals",
        "es.index.auto.create": "true",
        "es.mapping.id": "doc_id",
    }
    (document,) = elasticsearch.saved
    assert {
        "doc_id": "7:0",
        "@timestamp": at(),
        "llm_ticker": "AAA",
    }.items() <= document.items()


def test_user_options_are_passed_to_connectors(spark, monkeypatch):
    scored_df = scoring.live_verdicts(
        create_df(spark, "post_messages", []), WordListScorer()
    )
    settings = {
        "topic.kafka.client.id": "producer",
        "index.es.net.http.auth.pass": "made-up",
    }
    connector = FakeConnector(monkeypatch, DataFrameWriter)
    with overridden(
        spark, {f"spark.tickertone.{key}": value for key, value in settings.items()}
    ):
        topic = open_topic(spark, KAFKA_URL, {"minPartitions": "64"})
        index = open_index(spark, "es://search.example:9200/signals")
    topic.publish(create_df(spark, "payload binary", []))
    assert {
        "kafka.client.id": "producer",
        "minPartitions": "64",
    }.items() <= connector.given.items()
    index.append(scored_df)
    assert connector.given["es.net.http.auth.pass"] == "made-up"
    assert "made-up" not in repr(index)


@pytest.fixture
def answer_with(monkeypatch):
    """Stub the response to every HTTP request and return the list that captures the requests."""

    def stub_response(body: dict, status: int = 200) -> list[requests.PreparedRequest]:
        sent, response = [], requests.Response()
        response.status_code, response._content = status, json.dumps(body).encode()
        monkeypatch.setattr(
            requests.Session, "send", lambda _, r, **__: sent.append(r) or response
        )
        return sent

    return stub_response


def test_scoring_service_raises_on_non_200_status(answer_with):
    sent = answer_with({"sentiment": 1})
    assert ScoringService(URL)("$AAA") == {"sentiment": 1}
    assert json.loads(sent[0].body) == {"text": "$AAA"}
    answer_with({"sentiment": 1}, status=202)
    with pytest.raises(OSError, match="202"):
        ScoringService(URL)("$AAA")


def test_completion_service_sends_sampling_parameters(answer_with):
    sent = answer_with({"choices": [{"text": "[]"}]})
    assert (
        CompletionService(URL, "student")("prompt", max_tokens=9, temperature=0.5)
        == "[]"
    )
    expected = {
        "model": "student",
        "prompt": "prompt",
        "max_tokens": 9,
        "temperature": 0.5,
    }
    assert expected.items() <= json.loads(sent[0].body).items()


def test_api_key_is_sent_but_never_pickled(answer_with, monkeypatch):
    monkeypatch.setenv("TEACHER_KEY", "made-up-key")
    sent = answer_with({"choices": [{"message": {"content": "reply"}}]})
    teacher = ChatService(URL, "teacher", "TEACHER_KEY")
    assert teacher([{"role": "user", "content": "hello"}], temperature=0.2) == "reply"
    assert sent[0].headers["Authorization"] == "Bearer made-up-key"
    assert b"made-up-key" not in pickle.dumps(teacher)


def test_remote_teacher_is_rate_limited_but_stub_is_not(spark):
    assert configured_backend(spark, "teacher", STUB_BACKEND).policy == CallPolicy()
    settings = {"": URL, ".name": "big", ".threads": "4"}
    with overridden(
        spark, {f"spark.tickertone.teacher{k}": v for k, v in settings.items()}
    ):
        backend = configured_backend(spark, "teacher", STUB_BACKEND)
    assert backend.call == ChatService(URL, "big")
    assert backend.policy == CallPolicy(
        calls_per_second=10, threads=4, rows_per_instalment=3000
    )


def test_backend_resolves_import_path_and_raises_when_unset(spark):
    with overridden(spark, {"spark.tickertone.scorer": "os.path:basename"}):
        assert configured_backend(spark, "scorer").call is os.path.basename
    with pytest.raises(ValueError, match="spark.tickertone.scorer"):
        configured_backend(spark, "scorer")
