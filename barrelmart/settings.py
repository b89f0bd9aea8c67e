"""Library settings, stored in the Spark configuration so they can be set with ``--conf``."""

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value", int, str)


@dataclass(frozen=True)
class Setting(Generic[Value]):
    """A Spark configuration key and its default value."""

    key: str
    default: Value

    def get(self, spark: SparkSession) -> Value:
        """Return the configured value cast to the default's type, or the default if unset."""
        return type(self.default)(spark.conf.get(self.key, str(self.default)))


# Valid year range of the price history. Years outside it are treated as data entry errors.
FIRST_YEAR = Setting("spark.barrelmart.firstYear", 2016)
LAST_YEAR = Setting("spark.barrelmart.lastYear", 2026)

# Row limit for broadcasting a narrow lookup table. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = Setting("spark.barrelmart.maxBroadcastRows", 1_000_000)

# Skew thresholds: groups up to the first are sorted in one task, and those above the second are
# always split. Groups in between are split if they exceed the table's average rows per core.
SMALL_GROUP_ROWS = Setting("spark.barrelmart.smallGroupRows", 50_000)
HUGE_GROUP_ROWS = Setting("spark.barrelmart.hugeGroupRows", 20_000_000)

# Maximum number of independent job steps, such as mart builds, submitted concurrently.
CONCURRENT_STEPS = Setting("spark.barrelmart.concurrentSteps", 8)

# An upserted table is compacted once its batch count exceeds this threshold.
MAX_UNMERGED = Setting("spark.barrelmart.maxUnmergedBatches", 30)

# Spark catalog database that the marts are published to.
DATABASE = Setting("spark.barrelmart.database", "default")

# Maximum number of files per streaming micro-batch. Remaining files go to later batches.
FILES_PER_BATCH = Setting("spark.barrelmart.stream.filesPerBatch", 10_000)

# Trigger interval of a long-running stream, e.g. "1 hour". If empty, it drains the backlog and stops.
STREAM_INTERVAL = Setting("spark.barrelmart.stream.interval", "")
