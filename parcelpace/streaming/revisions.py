"""Convert a stream of record versions into a changelog using Spark's state store.

The state holds the latest version of each key. A state entry costs far more than a row, so keys are
hashed into buckets with one entry each, and a batch reads and writes only the buckets of its keys.
State never times out because a record can be corrected at any time.
"""

import json
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField

from parcelpace.functions.populations import all_not_null
from parcelpace.schemas import LONG, TEXT, TIME

COUNTED = "counted"
STATE_BUCKETS = 1 << 13

# Sorts before every hex digit, so concatenating encoded fields preserves their sort order.
_FIELD_TERMINATOR = "!"


def build_changelog(
    versions: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    payload_cols: Sequence[str],
    n_buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Emit each key's new ``payload_cols`` (``sign`` 1) and retract the previous ones (-1).

    The latest version is the highest row by ``order_by``, whose columns must be strings, integers
    or timestamps; nulls sort first. Rows are emitted only when the latest payload changes, so stale
    and replayed versions have no effect. Rows with ``counted`` set to true are initial state that
    the consumer has already counted, and must arrive in the first batch. Null keys are ignored.

    Keys must be strings or integers. ``n_buckets`` must not change for an existing checkpoint.
    """
    sort_keys = [_encode_sort_key(versions.schema[name]) for name in order_by]
    version = F.concat_ws(
        _FIELD_TERMINATOR, *sort_keys, F.to_json(F.struct(*payload_cols))
    )
    counted = F.col(COUNTED) if COUNTED in versions.columns else F.lit(False)
    encoded_df = versions.where(all_not_null(*key)).select(
        *key, counted.alias(COUNTED), version.alias("version")
    )
    output_schema = encoded_df.select(
        *key, F.col("version").alias("share"), F.lit(1).alias("sign")
    ).schema
    output_cols = pd.Index(output_schema.names)
    n_sort_keys = len(sort_keys)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep only the latest versions in each Arrow batch to reduce shuffle for hot keys."""
        for batch in batches:
            groups = pa.table(batch).group_by([*key, COUNTED], use_threads=False)
            latest = groups.aggregate([("version", "max")]).select(
                [*key, COUNTED, "version_max"]
            )
            yield from latest.rename_columns(batch.schema.names).to_batches()

    def update_bucket_state(
        bucket: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = _deserialize_state(state.get[0]) if state.exists else {}
        candidates = {}
        changes = []
        for pdf in pdfs:
            for *row_key, is_counted, encoded, _ in pdf.to_numpy(object).tolist():
                target, row_key = latest if is_counted else candidates, tuple(row_key)
                if encoded > target.get(row_key, ""):
                    target[row_key] = encoded
        for row_key, new in candidates.items():
            if new > (old := latest.get(row_key, "")):
                latest[row_key] = new
                payloads = [
                    encoded.split(_FIELD_TERMINATOR, n_sort_keys)[-1]
                    for encoded in (old, new)
                ]
                if payloads[0] != payloads[1]:
                    changes += [
                        (*row_key, payload, sign)
                        for payload, sign in zip(payloads, (-1, 1))
                        if payload
                    ]
        state.update((_serialize_state(latest),))
        if changes:
            yield pd.DataFrame(
                np.array(changes, object), columns=output_cols, dtype=object
            )

    return (
        encoded_df.mapInArrow(pre_aggregate, encoded_df.schema)
        .withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(n_buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_bucket_state,
            output_schema.toNullable(),
            "winners binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn(
            "share", F.from_json("share", versions.select(*payload_cols).schema)
        )
        .select(*key, "share.*", "sign")
    )


def _serialize_state(latest: dict[tuple, str]) -> bytes:
    return zlib.compress(json.dumps([list(latest), list(latest.values())]).encode(), 1)


def _deserialize_state(serialized: bytes) -> dict[tuple, str]:
    keys, versions = json.loads(zlib.decompress(serialized))
    return dict(zip(map(tuple, keys), versions))


def _encode_sort_key(field: StructField) -> Column:
    """Encode a column as an order-preserving hex string, with null as the empty string."""
    value = F.col(field.name)
    if field.dataType == TEXT:
        digits = F.hex(value)
    else:
        if field.dataType == TIME:
            value = F.timestamp_diff(
                "MICROSECOND", F.lit("1970-01-01").cast(TIME), value
            )
        digits = F.lpad(F.hex(value.cast(LONG).bitwiseXOR(-(1 << 63))), 16, "0")
    return F.coalesce(F.concat(F.lit("0"), digits), F.lit(""))
