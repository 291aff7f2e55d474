"""Landing zone for typed records from zipped exports, so each archive is extracted only once."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpace.operators.joins import anti_join
from parcelpace.operators.reshaping import empty_dataframe
from parcelpace.schemas import EXPORTS, Export, extend_schema
from parcelpace.sources import archives as zipped
from parcelpace.sources.archives import ARCHIVE_COLUMNS, ARCHIVE_ID, MANIFEST
from parcelpace.sources.exports import Exports
from parcelpace.storage.paths import SharedPath
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import write_results

_MANIFEST_TABLE = "manifest"
_FINISHED = "_FINISHED"


class Extraction:
    """Manages the ``extracted`` folder under a target folder.

    Each run adds a batch with a manifest and one table per export. A batch becomes visible to
    readers only once its commit marker is written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = SharedPath(spark, folder) / "extracted"

    def extract(self, archives: DataFrame) -> int:
        """Extract the archives that are not in a committed batch, and return their count."""
        extracted = self._read(_MANIFEST_TABLE, MANIFEST)
        pending = anti_join(archives.select(*ARCHIVE_ID), extracted, ARCHIVE_ID)
        n_pending, min_modified_at = pending.agg(
            F.count("*"), F.min("modified_at")
        ).first()
        if n_pending:
            # The filter lets the scan skip older files without reading their content.
            recent = archives.filter(F.col("modified_at") >= min_modified_at)
            self._add_batch(anti_join(recent, extracted, ARCHIVE_ID))
        return n_pending

    def manifest(self, archives: DataFrame) -> DataFrame:
        """Return the status of the seven files in each of the given, already extracted archives."""
        extracted = self._read(_MANIFEST_TABLE, MANIFEST)
        return extracted.join(archives.select(*ARCHIVE_ID), ARCHIVE_ID, "left_semi")

    def exports(self, archives: DataFrame) -> Exports:
        """Return the combined records of all complete ``archives``, and report incomplete ones.

        Previously extracted archives that have since been removed or replaced are excluded.
        """
        zipped.report_problems(self.manifest(archives), str(self._root))
        stale_archives = anti_join(
            self._read(_MANIFEST_TABLE, MANIFEST), archives, ARCHIVE_ID
        )
        all_current = stale_archives.isEmpty()

        def read_export(export: Export) -> DataFrame:
            records = self._read(
                export.table, extend_schema(export.schema, **ARCHIVE_COLUMNS)
            )
            current = (
                records
                if all_current
                else anti_join(records, stale_archives, ARCHIVE_ID)
            )
            return current.select(*export.schema.names)

        return Exports(read_export)

    def _add_batch(self, archives: DataFrame) -> None:
        batch_path = self._root / f"batch-{uuid.uuid4().hex}"
        with ScratchSpace(self._spark) as scratch:
            unpacked = zipped.unpack_archives(archives, records_of="complete")
            materialized = scratch.materialize(unpacked, "file_name")
            tables = {
                e.table: zipped.parse_records(
                    materialized, e.file_name, e.schema, *ARCHIVE_ID
                )
                for e in EXPORTS
            }
            tables[_MANIFEST_TABLE] = zipped.manifest(materialized)
            write_results(self._spark, str(batch_path), tables)
        (batch_path / _FINISHED).write_once()

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        paths = [
            str(marker.parent / table_name)
            for marker in self._root.glob(f"batch-*/{_FINISHED}")
        ]
        if not paths:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)
