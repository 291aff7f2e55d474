"""Streaming ingestion of zipped exports into all four warehouse tables.

Each archive is a full export that is validated and joined independently. The archive name is part
of every key, so all archives in a batch can be processed by the same few Spark jobs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.amounts import sum_counts, total
from parcelpace.operators.joins import semi_join, anti_join, skew_join
from parcelpace.operators.latest import deduplicate_by_key
from parcelpace.plans.quality import gate
from parcelpace.plans.star.dimensions import DIMENSIONS, Dimension
from parcelpace.plans.star.fact import build_fact
from parcelpace.risk.model import DelayModel
from parcelpace.schemas import ORDERS, TEXT, BINARY_FILE_SCHEMA, Export, schema_of
from parcelpace.session import run_concurrently
from parcelpace.sources import archives
from parcelpace.sources.exports import Exports
from parcelpace.storage.keyed import KeyedTable
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.streaming.job import StreamJob, read_file_stream
from parcelpace.warehouse.tables import Warehouse, with_delay_probability

# Archive statuses in order of precedence. Only LOADED archives contribute rows.
UNREADABLE = "unreadable"
INCOMPLETE = "incomplete"
FAILED_GATE = "failed_gate"
LOADED = "loaded"

_ARCHIVE_NAME = "archive_name"


class ArchiveInbox(StreamJob):
    """Upserts valid archives into a warehouse and records every status in ``archive_log``.

    Archives are ordered by name, with the latest sorting last. Each dimension row and each order's
    facts come from the latest archive that contains the key; no other rows are deleted. Lineage
    tables track the source archive of every key, so arrival order does not matter. Dimension
    changes with a load sequence number take precedence over all archives.

    A logged archive is never reprocessed, so a corrected one needs a new name. Facts are scored
    with ``model``, falling back to the model from the last full load, or else left unscored.
    """

    name = "archive_inbox"
    stores_batches = False

    def __init__(self, warehouse: Warehouse, model: DelayModel | None = None):
        super().__init__(warehouse.spark, warehouse.folder)
        self._warehouse = warehouse
        self._model = model or warehouse.models.latest()
        self._zip_folder: str | None = None
        self._log = self._table("archive_log", [_ARCHIVE_NAME], "status")
        self._origins = {
            export: self._table(
                f"archive_origin_{export.table}", export.key, _ARCHIVE_NAME
            )
            for export in (ORDERS, *(dimension.export for dimension in DIMENSIONS))
        }

    def seed(self) -> None:
        self._warehouse.create()
        for table in (self._log, *self._origins.values()):
            table.create()

    def arrivals(self, path: str, **read_options: object) -> DataFrame:
        """Stream the folder's ``source_archives`` table if it exists, otherwise its zip files."""
        table_path = archives.archive_table_path(self.spark, path)
        if table_path.exists():
            self._zip_folder = None
            return read_file_stream(
                self.spark, str(table_path), archives.ARCHIVE_TABLE, **read_options
            )
        self._zip_folder = path
        files = read_file_stream(
            self.spark, path, BINARY_FILE_SCHEMA, "zip", **read_options
        )
        return files.select(
            archives.archive_name_from_uri("_metadata.file_path"), "content"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(self.spark) as scratch:
            unpacked_df = archives.unpack_archives(
                self._unfinished(batch_df), records_of="complete"
            )
            unpacked_df = scratch.materialize(unpacked_df, "file_name")

            def parse_export(export: Export) -> DataFrame:
                return archives.parse_records(
                    unpacked_df, export.file_name, export.schema, _ARCHIVE_NAME
                )

            orders = scratch.materialize(parse_export(ORDERS))
            statuses = scratch.materialize(
                _derive_archive_statuses(archives.manifest(unpacked_df), orders)
            )
            valid_archives = statuses.filter(F.col("status") == LOADED)

            def read_accepted_records(export: Export) -> DataFrame:
                df = orders if export == ORDERS else parse_export(export)
                return semi_join(df, valid_archives, [_ARCHIVE_NAME])

            exports = Exports(read_accepted_records)
            merge_tasks = [
                partial(self._merge_dimension, d, exports, scratch) for d in DIMENSIONS
            ]
            run_concurrently(
                self.spark, [*merge_tasks, partial(self._merge_fact, exports, scratch)]
            )
            self._log.merge(statuses)

    def result(self) -> DataFrame:
        """Return each archive's status and its stored row counts, delay count and freight total."""
        star = self._warehouse.read()

        def aggregate_by_archive(
            df: DataFrame, export: Export, **measures: Column
        ) -> DataFrame:
            joined_df = skew_join(df, self._origins[export].read(), export.key)
            return joined_df.groupBy(_ARCHIVE_NAME).agg(
                *(m.alias(name) for name, m in measures.items())
            )

        metrics = self._log.read().unionByName(
            aggregate_by_archive(
                star.fact_deliveries,
                ORDERS,
                n_facts=F.count("*"),
                n_delayed=F.count_if(F.col("is_delayed") == 1),
                freight_total=total("freight_value"),
            ),
            allowMissingColumns=True,
        )
        count_cols = [dimension.name.replace("dim_", "n_") for dimension in DIMENSIONS]
        for dimension, count_col in zip(DIMENSIONS, count_cols):
            dimension_df = getattr(star, dimension.name)
            counts = aggregate_by_archive(
                dimension_df, dimension.export, **{count_col: F.count("*")}
            )
            metrics = metrics.unionByName(counts, allowMissingColumns=True)
        return metrics.groupBy(_ARCHIVE_NAME).agg(
            F.max("status").alias("status"),
            *(
                sum_counts(name).alias(name)
                for name in (*count_cols, "n_facts", "n_delayed")
            ),
            F.coalesce(F.max("freight_total"), F.lit(0.0)).alias("freight_total"),
        )

    def _table(self, name: str, key: Sequence[str], version_col: str) -> KeyedTable:
        schema = schema_of(dict.fromkeys([*key, version_col], TEXT))
        return KeyedTable(self.spark, self.folder, name, schema, key, version_col)

    def _unfinished(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's archives that are not yet in the log, deduplicated by name."""
        self._log.files.recover()
        if self._zip_folder is None:
            batch_df = deduplicate_by_key(batch_df, [_ARCHIVE_NAME])
        else:
            batch_df = batch_df.unionByName(
                archives.find_empty_archives(self.spark, self._zip_folder)
            )
        return anti_join(batch_df, self._log.read(), [_ARCHIVE_NAME]).withColumn(
            "modified_at", F.lit(0)
        )

    def _latest(
        self, export: Export, exports: Exports, scratch: ScratchSpace
    ) -> DataFrame:
        """Update the lineage table and return the batch rows from each key's latest archive."""
        df = scratch.materialize(exports[export])
        lineage_table = self._origins[export]
        lineage_table.merge(df)
        latest_archives = lineage_table.rows_for(df)
        return scratch.materialize(
            semi_join(df, latest_archives, [*export.key, _ARCHIVE_NAME])
        )

    def _merge_dimension(
        self, dimension: Dimension, exports: Exports, scratch: ScratchSpace
    ) -> None:
        table = self._warehouse.dimensions[dimension.name]
        table.load(
            self._latest(dimension.export, exports, scratch), table.exported.load_seq()
        )

    def _merge_fact(self, exports: Exports, scratch: ScratchSpace) -> None:
        orders = self._latest(ORDERS, exports, scratch)
        fact = build_fact(
            exports.replacing({ORDERS: orders}), within=[_ARCHIVE_NAME]
        ).drop(_ARCHIVE_NAME)
        self._warehouse.fact.replace_orders(
            orders, with_delay_probability(self._model, fact)
        )
        self._warehouse.fact.mark_loaded()


def _derive_archive_statuses(manifest: DataFrame, orders: DataFrame) -> DataFrame:
    file_statuses = manifest.groupBy(_ARCHIVE_NAME).agg(
        F.collect_set("status").alias("files")
    )
    status = (
        F.when(F.array_contains("files", archives.UNREADABLE), UNREADABLE)
        .when(F.array_contains("files", archives.MISSING), INCOMPLETE)
        .when(~F.col("passed"), FAILED_GATE)
        .otherwise(LOADED)
    )
    gate_results = gate.assess_order_quality(orders, _ARCHIVE_NAME)
    return file_statuses.join(gate_results, _ARCHIVE_NAME, "left").select(
        _ARCHIVE_NAME, status.alias("status")
    )
