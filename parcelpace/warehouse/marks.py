"""Watermarks that track which incremental loads a table's full exports already include."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.schemas import LOAD_SEQ
from parcelpace.storage.table import Table

_PREFIX = "export-load-"


class ExportWatermark:
    """The highest ``load_seq`` recorded as included in a full export. It never decreases."""

    def __init__(self, table: Table):
        self._folder = table.meta

    def is_set(self) -> bool:
        """Return True if any export has been recorded."""
        return self._folder.last(f"{_PREFIX}*") is not None

    def load_seq(self) -> int:
        """Return the current watermark, or 0 if it is not set."""
        marker = self._folder.last(f"{_PREFIX}*")
        return int(marker.name.removeprefix(_PREFIX)) if marker else 0

    def advance(self, load_seq: int) -> int:
        """Record that an export includes changes up to ``load_seq``, and return the watermark."""
        marker = self._folder / f"{_PREFIX}{load_seq:019d}"
        if not marker.exists():
            marker.write_once()
        return self.load_seq()

    def unseen(self, changes: DataFrame) -> DataFrame:
        """Return the changes above the watermark, or all changes if the watermark is 0."""
        watermark = self.load_seq()
        return changes.filter(F.col(LOAD_SEQ) > watermark) if watermark else changes
