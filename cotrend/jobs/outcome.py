"""Row-count metrics reported by job runs."""

import logging
from collections import Counter
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """Job metrics: rows written, and counts of skipped or flagged rows, files or crawls by reason."""

    written: int
    set_aside: dict[str, int] = field(default_factory=dict)

    def __add__(self, other: "Outcome") -> "Outcome":
        return Outcome(
            self.written + other.written,
            dict(Counter(self.set_aside) + Counter(other.set_aside)),
        )


class RowCountObserver:
    """Counts rows matching named conditions while a write consumes ``rows``, without an extra scan."""

    def __init__(self, source: DataFrame, **conditions: Column):
        self._source = source
        self._counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._observation = Observation()
        self.rows = source.observe(self._observation, *self._counts)

    def outcome(self, table_name: str, rows_written: int) -> Outcome:
        """Return the metrics of the completed write, logging any nonzero condition counts."""
        try:
            counts = self._observation.get
        except Py4JJavaError:
            # When a write turns out to be empty, Spark prunes its plan along with the observed metrics.
            counts = self._source.agg(*self._counts).first().asDict()
        nonzero_counts = {name: count for name, count in counts.items() if count}
        if nonzero_counts:
            log.warning("%s: set aside %s", table_name, nonzero_counts)
        return Outcome(rows_written, nonzero_counts)
