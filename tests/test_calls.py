"""Tests for calls to user-supplied functions: error isolation, limits and model reuse."""

import os
import time
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.doubles import Spy
from tests.support import values
from tickertone.models.interfaces import LazyWorkerModel
from tickertone.operators.calls import CallPolicy, with_reply
from tickertone.plans import scoring


def create_replies_df(spark, n_rows: int, func, policy=CallPolicy()):
    return with_reply(spark.range(n_rows, numPartitions=1), "reply", "id", func, policy)


def test_failed_call_affects_only_its_row(spark):
    def call(row_id):
        return ["fine", None, "half \ud83d"][row_id]

    assert values(create_replies_df(spark, 4, call)) == [
        (0, "fine", None),
        (1, None, "TypeError: expected a text as reply, got NoneType"),
        (2, "half ?", None),
        (3, None, "IndexError: list index out of range"),
    ]


def test_hanging_call_times_out_without_blocking_other_rows(spark):
    def call(row_id):
        time.sleep(60 if row_id == 1 else 0)
        return "fine"

    replies_df = create_replies_df(spark, 3, call, CallPolicy(timeout_s=0.5, tasks=1))
    assert values(replies_df) == [
        (0, "fine", None),
        (1, None, "TimeoutError: no answer in 0.5 s"),
        (2, "fine", None),
    ]


def test_filtering_on_reply_does_not_repeat_call(spark, tmp_path):
    spy = Spy(str, tmp_path)
    create_replies_df(spark, 50, spy).filter(F.col("reply") != "7").filter(
        F.isnull("call_error")
    ).collect()
    assert sorted(spy.noted()) == list(range(50))


def test_rate_limit_applies_across_tasks_and_threads(spark, tmp_path):
    spy = Spy(str, tmp_path)
    create_replies_df(
        spark, 40, spy, CallPolicy(calls_per_second=20, tasks=4, threads=3)
    ).collect()
    times = sorted(spy.noted("time"))
    peak_calls_per_second = max(
        sum(start <= t < start + 1 for t in times) for start in times
    )
    assert peak_calls_per_second <= 20 + 4


def test_threads_run_slow_calls_concurrently(spark, tmp_path):
    spy = Spy(lambda row_id: str(time.sleep(1)), tmp_path)
    create_replies_df(spark, 6, spy, CallPolicy(tasks=1, threads=6)).collect()
    assert all(
        later - earlier < 0.9 for earlier, later in pairwise(sorted(spy.noted("time")))
    )


def test_calls_are_distributed_across_all_cores(spark):
    replies_df = create_replies_df(
        spark, 1000, lambda row_id: str(TaskContext.get().partitionId())
    )
    assert (
        len(set(values(replies_df, "reply"))) == spark.sparkContext.defaultParallelism
    )


def test_failed_batch_is_retried_row_by_row(spark, tmp_path):
    spy = Spy(lambda row_ids: [str(12 // row_id) for row_id in row_ids], tmp_path)
    replies_df = create_replies_df(spark, 6, spy, CallPolicy(tasks=1, rows_per_call=3))
    assert [reply for _, reply, _ in values(replies_df)] == [
        None,
        "12",
        "6",
        "4",
        "3",
        "2",
    ]
    assert sorted(map(len, spy.noted())) == [1, 1, 1, 3, 3]


def test_scorer_supports_batched_calls(spark):
    def scorer(texts):
        return [{"ticker": text, "sentiment": 0.5} for text in texts]

    texts_df = spark.range(20).select(F.col("id").cast("string").alias("text"))
    scored_df = scoring.score(texts_df, scorer, CallPolicy(tasks=2, rows_per_call=4))
    assert {(row.text == row.ticker, row.sentiment) for row in scored_df.collect()} == {
        (True, 0.5)
    }


def test_calls_are_retried_after_worker_crash(spark):
    def call(row_id):
        if row_id == 5 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return str(row_id)

    assert values(create_replies_df(spark, 20, call)) == [
        (n, str(n), None) for n in range(20)
    ]


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    load_spy = Spy(str, tmp_path)
    n_tasks = 5 * spark.sparkContext.defaultParallelism
    model = LazyWorkerModel(lambda: load_spy(os.getpid()) and str)
    replies_df = create_replies_df(spark, 2 * n_tasks, model, CallPolicy(tasks=n_tasks))
    assert values(replies_df, "call_error") == [(None,)] * (2 * n_tasks)
    assert len(load_spy.noted()) == len(set(load_spy.noted())) < n_tasks


def test_model_load_error_fails_job(spark):
    model = LazyWorkerModel(lambda: open("/no/such/weights"))
    with pytest.raises(PythonException, match="no/such/weights"):
        create_replies_df(spark, 1, model, CallPolicy(tasks=1)).collect()


def test_call_policy_rejects_non_positive_values():
    with pytest.raises(ValueError, match="threads"):
        CallPolicy(threads=0)
