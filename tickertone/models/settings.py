"""Resolve model backends from the Spark config, so deployments can swap them without code changes.

`spark.tickertone.<role>` is an HTTP URL or the `module:attribute` of a callable. With a URL, you
can also set `spark.tickertone.<role>.name` (the served model) and
`spark.tickertone.<role>.apiKeyVariable`. The `CallPolicy` fields are set by `.timeoutSeconds`,
`.callsPerSecond`, `.threads`, `.tasks`, `.rowsPerCall` and `.rowsPerInstalment`.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from tickertone.models.remote import ChatService, CompletionService, ScoringService
from tickertone.models.stand_ins import WordListModel, WordListScorer, WordListTeacher
from tickertone.operators.calls import CallPolicy

logger = logging.getLogger(__name__)

STUB_BACKEND = "stand-in"

SCORER_POLICY = CallPolicy(timeout_s=10)
MODEL_POLICY = CallPolicy()
TEACHER_POLICY = CallPolicy(calls_per_second=10, rows_per_instalment=3000)

_ROLES = {
    "scorer": (ScoringService, WordListScorer, SCORER_POLICY),
    "model": (CompletionService, WordListModel, MODEL_POLICY),
    "teacher": (ChatService, WordListTeacher, TEACHER_POLICY),
}

_POLICY_SETTINGS = {
    "timeoutSeconds": ("timeout_s", float),
    "callsPerSecond": ("calls_per_second", float),
    "threads": ("threads", int),
    "tasks": ("tasks", int),
    "rowsPerCall": ("rows_per_call", int),
    "rowsPerInstalment": ("rows_per_instalment", int),
}


class MissingBackendError(ValueError):
    """Raised when a job requires a model that is not configured in the session."""


@dataclass(frozen=True)
class Backend:
    """A model callable, its call policy, and the name recorded with its responses."""

    name: str
    call: Callable
    policy: CallPolicy


def configured_backend(
    spark: SparkSession, role: str, default: str | None = None
) -> Backend:
    """Return the session's `scorer`, `model` or `teacher` backend, falling back to `default`."""
    client_cls, stub_cls, policy = _ROLES[role]
    key = f"spark.tickertone.{role}"
    backend_spec = spark.conf.get(key, default)
    if backend_spec is None:
        raise MissingBackendError(
            f"set {key} to a URL, to module:attribute, or to {STUB_BACKEND}"
        )
    if backend_spec == STUB_BACKEND:
        logger.warning(
            "the %s is a word-list stand-in; set %s to use a real one", role, key
        )
        name = STUB_BACKEND
        model_fn = stub_cls()
        policy = CallPolicy(policy.timeout_s)
    elif backend_spec.startswith(("http://", "https://")):
        model = spark.conf.get(f"{key}.name", None)
        name = model or client_cls.__name__
        model_fn = client_cls(
            backend_spec, model, spark.conf.get(f"{key}.apiKeyVariable", None)
        )
    else:
        name = backend_spec
        model_fn = resolve_name(backend_spec)
    return Backend(name, model_fn, configured_policy(spark, role, policy))


def configured_policy(spark: SparkSession, role: str, policy: CallPolicy) -> CallPolicy:
    """Return `policy` with the session's overrides for `role` applied."""
    for setting, (field, parse) in _POLICY_SETTINGS.items():
        if value := spark.conf.get(f"spark.tickertone.{role}.{setting}", None):
            policy = replace(policy, **{field: parse(value)})
    return policy
