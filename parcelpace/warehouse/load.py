"""Full load: validate the exports, then write the dimensions and the scored fact table."""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.reshaping import single_row_dataframe
from parcelpace.plans.quality import gate
from parcelpace.plans.star.fact import build_fact, build_unfiltered_fact
from parcelpace.risk.scoring import score_deliveries
from parcelpace.schemas import ORDERS
from parcelpace.session import run_concurrently
from parcelpace.sources.exports import Exports
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.warehouse.extraction import Extraction
from parcelpace.warehouse.refresh import delete_superseded_changes, with_merged_changes
from parcelpace.warehouse.tables import (
    StarSchemaSnapshot,
    Warehouse,
    with_null_probability,
)

log = logging.getLogger(__name__)


def load_exports(
    exports: Exports, warehouse: Warehouse, quarantine: bool = False, load_seq: int = 0
) -> None:
    """Load all seven exports, refitting the delay model.

    A missing export or a failed quality gate raises before anything is written. Dimensions are
    upserted by key and the fact table is overwritten, so the load is idempotent and safe to retry.

    ``load_seq`` is the last incremental load that the exports include. Changes up to that load are
    superseded; newer order changes, address changes and line item corrections are still applied to
    the fact table. The export watermark never decreases, even if ``load_seq`` is lower.

    Orders delivered before their purchase timestamp, whether exported or merged, are loaded with a
    warning. If ``quarantine`` is set, they are written to ``quarantined_orders`` instead.
    """
    exports.require_all()
    gate.enforce_quality_gate(exports.orders)
    if watermark := warehouse.fact.exported.advance(load_seq):
        delete_superseded_changes(warehouse.fact, watermark)
        warehouse.corrections.supersede(watermark)
    exports = with_merged_changes(exports, warehouse.fact)
    if quarantine:
        clean_orders, _ = gate.quarantine(exports.orders, warehouse.folder)
        exports = exports.replacing({ORDERS: clean_orders})
    warehouse.store(exports, partial(_load_scored_fact, warehouse))


def _load_scored_fact(warehouse: Warehouse, exports: Exports) -> None:
    with ScratchSpace(warehouse.spark) as scratch:
        unfiltered_fact = warehouse.with_corrected_lines(build_unfiltered_fact(exports))
        scored_fact, model = score_deliveries(unfiltered_fact, scratch)
        writes = [
            partial(warehouse.fact.overwrite, scored_fact),
            partial(warehouse.models.add, model),
        ]
        run_concurrently(warehouse.spark, writes)


def load_archives(
    archives: DataFrame,
    warehouse: Warehouse,
    quarantine: bool = False,
    load_seq: int = 0,
) -> None:
    """Extract new archives, then load the combined records of all complete archives."""
    extraction = Extraction(warehouse.spark, warehouse.folder)
    extraction.extract(archives)
    load_exports(extraction.exports(archives), warehouse, quarantine, load_seq)


def load_without_validation(
    exports: Exports, warehouse: Warehouse, dimensions: Collection[str] | None = None
) -> None:
    """Load the fact table and some or all dimensions for ad-hoc analysis.

    The quality gate and model scoring are skipped.
    """

    def load_fact(current_exports: Exports) -> None:
        warehouse.fact.overwrite(
            with_null_probability(
                warehouse.with_corrected_lines(build_fact(current_exports))
            )
        )

    warehouse.store(with_merged_changes(exports, warehouse.fact), load_fact, dimensions)


def run_load_with_report(
    load_fn: Callable[[Warehouse], None], warehouse: Warehouse
) -> DataFrame:
    """Run a load and return one summary row per table.

    ``loaded`` is false if the quality gate fails.
    """
    try:
        load_fn(warehouse)
    except gate.QualityGateFailed as exc:
        log.error("nothing was loaded: %s", exc)
        return single_row_dataframe(
            warehouse.spark,
            table_name=F.explode(F.lit(list(StarSchemaSnapshot._fields))),
            loaded=F.lit(False),
            n_rows=F.lit(None).cast("long"),
            n_delayed=F.lit(None).cast("long"),
            freight_total=F.lit(None).cast("double"),
        )
    return warehouse.summary().select(
        "table_name",
        F.lit(True).alias("loaded"),
        "n_rows",
        "n_delayed",
        "freight_total",
    )
