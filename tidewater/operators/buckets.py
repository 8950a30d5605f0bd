"""A table of current rows in buckets by key, of which an update rewrites only those it touches.

Under the table's root folder:

* ``rows/v<k>/_bucket=<b>`` - the rows of bucket b, as version k left them;
* ``index/v<k>``            - for every bucket of version k, the version that wrote it last.

A version is complete once its index exists, and never changes files of earlier
ones: readers of an earlier version are not disturbed, and an update that died
half-way is repeated under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.upsert import latest_per_key

BUCKET = "_bucket"
#: Enough for tests and small lakes; a bucket should fit into one task's memory.
BUCKETS = 8


class BucketedTable:
    """Versions of a table whose rows are spread over ``buckets`` buckets by the hash of ``key``.

    The number of buckets is fixed with the first version. The index holds one
    row per bucket, so its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str = "id", buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def index(self, version: int | None) -> dict[int, int]:
        """The version in which each bucket was last written; empty before the first one."""
        if version is None:
            return {}
        rows = self.spark.read.parquet(f"{self.root}/index/v{version}").collect()
        if any(r.buckets != self.buckets for r in rows):
            raise ValueError(f"{self.root} has {rows[0].buckets} buckets, not {self.buckets}")
        return {r.bucket: r.version for r in rows}

    def touched_by(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def read(self, version: int | None, only: list[int] | None = None) -> DataFrame:
        """The rows of ``version``, or of its buckets ``only``; no rows before the first version."""
        paths = [f"{self.root}/rows/v{v}/{BUCKET}={b}" for b, v in self.index(version).items() if only is None or b in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, touched: list[int], previous: int | None, version: int) -> None:
        """Make ``version`` from ``previous`` by replacing the buckets ``touched`` with ``rows``."""
        index = self.index(previous) | dict.fromkeys(touched, version)
        if touched:
            rows.select(*self.schema.names, self._bucket().alias(BUCKET)).hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).option(
                "partitionOverwriteMode", "static"
            ).mode("overwrite").parquet(f"{self.root}/rows/v{version}")
        entries = [(b, v, self.buckets) for b, v in index.items()]
        self.spark.createDataFrame(entries, "bucket int, version long, buckets int").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/index/v{version}"
        )

    def upsert(self, incoming: DataFrame, previous: int | None, version: int) -> tuple[DataFrame, DataFrame]:
        """Make ``version`` from ``previous`` and the row versions ``incoming``, of which the current one of each key stays.

        Returns the rows of the touched buckets before and after; whatever is
        summed over the table changes by the difference of their sums.
        """
        touched = self.touched_by(incoming)
        before = self.read(previous, touched)
        # Many versions of one key become one row before they meet the table.
        rows = latest_per_key(incoming.select(*self.schema.names), self.key)
        self.write(latest_per_key(before.unionByName(rows), self.key), touched, previous, version)
        return before, self.read(version, touched)
