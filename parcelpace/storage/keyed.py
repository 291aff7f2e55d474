"""Hash-bucketed tables that store the latest row per key and accept upserts in any order.

Rows are partitioned by the low bits (the suffix) of their key's hash. The number of bits scales
with the table, so that bucket count and bucket size both grow roughly as the square root of the
row count. A merge rewrites only the affected buckets, splitting any that still use too few bits.
No bucket index is needed: a key belongs to the longest suffix of its hash that has a folder.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpace.functions.populations import all_not_null
from parcelpace.operators.joins import semi_join
from parcelpace.operators.latest import deduplicate_by_key
from parcelpace.schemas import INT, extend_schema
from parcelpace.storage.table import Table

BUCKET = "bucket"

# Also limits how many bucket IDs the driver collects per batch.
_MAX_BUCKET_BITS = 16
_MAX_UNSPLIT_ROWS = 4096
# Hash bits used for the initial load's row-count histogram; enough to detect a hot key.
_HISTOGRAM_BITS = 8
_SKEW_THRESHOLD_ROWS = 100_000


def bits_for(n_rows: int) -> int:
    """Return the number of hash bits used to bucket a table of ``n_rows`` rows."""
    n_buckets = math.ceil(n_rows / max(_MAX_UNSPLIT_ROWS, 4 * math.sqrt(n_rows)))
    return min(max(n_buckets - 1, 0).bit_length(), _MAX_BUCKET_BITS)


class KeyedTable:
    """A table with one row per key, chosen by highest ``version``, then highest ``tie_break``.

    The result depends only on the set of rows ever merged, so replayed and out-of-order batches
    are safe. Rows with a null in any key column are ignored. Superseded rows are never kept in
    the data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        key: Sequence[str],
        version: Column | str,
        tie_break: Sequence[str] = (),
    ):
        self.name = name
        self.schema = schema
        self._key = list(key)
        self._version = version
        self._tie_break = list(tie_break)
        storage_schema = extend_schema(schema, **{BUCKET: INT})
        self.files = Table(
            spark, folder, name, storage_schema, BUCKET, arrives_grouped=True
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.files.create()

    def is_unused(self) -> bool:
        """Return whether the table is empty and has no rewrite in progress."""
        return not self.files.partitions() and not self.files.is_being_rewritten()

    def read(self) -> DataFrame:
        """Return the latest row for every key."""
        return self.files.read().drop(BUCKET)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, reading only the matching buckets."""
        if self.files.is_being_rewritten():
            return semi_join(self.read(), keys_df, self._key)
        buckets = _find_buckets_for_suffixes(
            self._endings(keys_df), self.files.partitions()
        )
        return semi_join(self._rows_in(buckets), keys_df, self._key)

    def merge(self, changes: DataFrame, replace_equal_versions: bool = False) -> None:
        """Upsert ``changes`` by rewriting the affected buckets.

        With ``replace_equal_versions``, an incoming row also replaces a stored row of the same
        version, for example when a new export of a table should supersede the previous one.
        """
        self.files.recover()
        changes = changes.filter(all_not_null(*self._key)).select(*self.schema.names)
        existing_buckets = self.files.partitions()
        if not existing_buckets:
            suffix_counts = self._endings(changes, _HISTOGRAM_BITS)
            changes = self._without_hot_keys(changes, suffix_counts, _HISTOGRAM_BITS)
            self.files.overwrite(
                self._latest(changes, bits_for(sum(suffix_counts.values())))
            )
        elif suffix_counts := self._endings(changes):
            changes = self._without_hot_keys(changes, suffix_counts, _MAX_BUCKET_BITS)
            affected_buckets = _find_buckets_for_suffixes(
                suffix_counts, existing_buckets
            )
            stored_df = self._rows_in(affected_buckets)
            # Buckets are random samples of the keys, so extrapolate the table size from these.
            estimated_rows = (
                stored_df.count()
                * len(existing_buckets)
                // max(len(affected_buckets), 1)
            )
            bits = max(
                bits_for(max(estimated_rows, sum(suffix_counts.values()))),
                max(existing_buckets).bit_length(),
            )
            combined_df = stored_df.withColumn("favoured", F.lit(False)).unionByName(
                changes.withColumn("favoured", F.lit(replace_equal_versions))
            )
            child_buckets = (
                n
                for n in range(1 << bits)
                if _find_bucket_for_suffix(n, existing_buckets) in affected_buckets
            )
            buckets_to_rewrite = {
                *affected_buckets,
                *child_buckets,
                *(suffix % (1 << bits) for suffix in suffix_counts),
            }
            self.files.rewrite(
                self._latest(combined_df, bits, "favoured"), buckets_to_rewrite
            )

    def discard(self, condition: Column) -> None:
        """Delete the rows that match ``condition``."""
        self.files.recover()
        affected_df = self.files.read().filter(condition).select(BUCKET).distinct()
        if buckets := [bucket for (bucket,) in affected_df.collect()]:
            remaining_df = self.files.read_partitions(buckets).filter(
                ~F.coalesce(condition, F.lit(False))
            )
            self.files.rewrite(remaining_df, buckets)

    def _ending(self, bits: int) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(1 << bits)).cast(INT)

    def _endings(self, rows: DataFrame, bits: int = _MAX_BUCKET_BITS) -> dict[int, int]:
        """Count rows per hash suffix, using the maximum suffix length by default."""
        valid_df = rows.filter(all_not_null(*self._key))
        return dict(valid_df.groupBy(self._ending(bits)).count().collect())

    def _without_hot_keys(
        self, rows: DataFrame, suffix_counts: dict[int, int], bits: int
    ) -> DataFrame:
        """Deduplicate skewed input early, since all rows of a bucket are shuffled to one task."""
        if max(suffix_counts.values(), default=0) <= _SKEW_THRESHOLD_ROWS + 2 * (
            sum(suffix_counts.values()) >> bits
        ):
            return rows
        return deduplicate_by_key(rows, self._key, [self._version, *self._tie_break])

    def _rows_in(self, buckets: set[int]) -> DataFrame:
        return self.files.read_partitions(buckets).drop(BUCKET)

    def _latest(self, rows: DataFrame, bits: int, *priority_columns: str) -> DataFrame:
        """Return the latest row per key, partitioned by bucket.

        Deduplication and the subsequent write share a single shuffle.
        """
        bucketed_df = rows.withColumn(BUCKET, self._ending(bits)).repartition(BUCKET)
        order_by = [self._version, *priority_columns, *self._tie_break]
        latest_df = deduplicate_by_key(bucketed_df, [BUCKET, *self._key], order_by)
        return latest_df.select(*self.schema.names, BUCKET)


def _find_bucket_for_suffix(suffix: int, buckets: set[int]) -> int | None:
    """Return the bucket that holds keys with this hash suffix, or ``None`` if there is none."""
    candidates = (suffix % (1 << bits) for bits in range(suffix.bit_length(), -1, -1))
    return next((bucket for bucket in candidates if bucket in buckets), None)


def _find_buckets_for_suffixes(suffixes: Iterable[int], buckets: set[int]) -> set[int]:
    return {_find_bucket_for_suffix(suffix, buckets) for suffix in suffixes} - {None}
