"""Persistent cache of model call results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.calls import CallPolicy, process_in_batches
from tickertone.sources.files import Folder
from tickertone.sources.stored import AppendTable


@dataclass(frozen=True)
class ReplyCache:
    """Stores the `completion` or `call_error` of each model call by request `key`.

    Completions are reused to avoid paying twice. Requests with only failures are retried next run.
    """

    folder: Folder
    schema: str
    key: tuple[str, ...]

    @property
    def attempts(self) -> AppendTable:
        return AppendTable(self.folder, self.schema)

    def fill(
        self,
        requests: DataFrame,
        call_model: Callable[[DataFrame], DataFrame],
        policy: CallPolicy,
    ) -> None:
        """Run `call_model` in batches on requests with no completion yet, and store the results."""
        completed = self.attempts.read_for(requests, self.key[0]).filter(
            F.isnotnull("completion")
        )
        pending = requests.join(completed, list(self.key), "left_anti")
        process_in_batches(
            pending, policy, lambda batch: self.attempts.append(call_model(batch))
        )

    def read(self) -> DataFrame:
        """Return one row per request: its completion, or else an arbitrary failed attempt."""
        attempts = self.attempts.read()
        key = list(self.key)
        completed = attempts.filter(F.isnotnull("completion"))
        failed = attempts.filter(F.isnull("completion")).dropDuplicates(key)
        return completed.unionByName(failed.join(completed, key, "left_anti"))
