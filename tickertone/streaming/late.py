"""Storage for late rows that arrive behind the watermark."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.times import to_micros
from tickertone.operators.reduce import union_all
from tickertone.session import cached
from tickertone.sources.stored import AppendTable
from tickertone.streaming.runs import StreamRunner


@dataclass(frozen=True)
class LateRowStore:
    """Stores every late row that a stateful stream may have dropped, so that it can be replayed.

    A row is late if it trails the maximum event time of earlier batches by at least `lateness`.
    Each input has its own event-time column in `times`, and the slowest input sets the watermark.
    """

    table: AppendTable
    times: Sequence[str]
    lateness: timedelta

    def start(
        self,
        inputs: DataFrame,
        results: DataFrame,
        target: AppendTable,
        run: StreamRunner,
    ) -> StreamingQuery:
        """Start a query that appends `results` to `target` and late `inputs` to this store."""

        def write_batch(batch: DataFrame, load_id: str) -> bool:
            with cached(batch):
                self._set_aside(batch.filter("is_input"), load_id)
                return target.append(batch.filter(F.isnull("is_input")), load_id)

        combined = union_all(results, inputs.withColumn("is_input", F.lit(True)))
        return run.start_stateful(combined, write_batch)

    def _set_aside(self, df: DataFrame, load_id: str) -> None:
        event_times = {name: F.unix_micros(name) for name in self.times}
        max_times = self.table.highest()
        watermark = min(max_times.get(name, 0) for name in event_times) - to_micros(
            self.lateness
        )
        self.table.append(
            df,
            load_id,
            F.coalesce(*event_times.values()) <= max(watermark, 0),
            **event_times
        )
