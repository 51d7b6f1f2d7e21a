"""Run the end-to-end pipeline for one snapshot, from source CSV files to the star schema."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from tiermart.plans.alerts import AlertHandler
from tiermart.plans.bronze import extract, load_bronze
from tiermart.plans.gold import build_gold
from tiermart.plans.outcomes import NoInputError, RunSummary
from tiermart.plans.silver import build_silver
from tiermart.quality.rules import MIN_GEOLOCATION_RATIO
from tiermart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    folder: str,
    snapshot_id: str | None = None,
    file_names: Mapping[str, str] | None = None,
    check_headers: bool = False,
    min_geolocation_ratio: float = MIN_GEOLOCATION_RATIO,
    alert_handlers: Sequence[AlertHandler] = (),
) -> list[RunSummary]:
    """Extract a source snapshot and run the bronze, silver and gold layers in order.

    Each layer reads the persisted output of the previous layer, so if silver fails, gold is built
    from the last successful snapshot. A layer with no valid input is skipped and omitted from the
    returned summaries.
    """
    extract(warehouse, folder, snapshot_id, file_names)
    bronze = partial(load_bronze, check_headers=check_headers)
    silver = partial(build_silver, min_geolocation_ratio=min_geolocation_ratio)
    summaries = []
    for layer in (bronze, silver, build_gold):
        try:
            summaries.append(layer(warehouse, alert_handlers=alert_handlers))
        except NoInputError as exc:
            logger.warning("layer left out: %s", exc)
    return summaries
