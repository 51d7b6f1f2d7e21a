"""Alerts for runs that fail or finish with warnings."""

import json
import logging
import urllib.request
from collections.abc import Callable, Iterable

from tiermart.plans.outcomes import RunSummary
from tiermart.storage.catalog import SUCCESS

logger = logging.getLogger(__name__)

AlertHandler = Callable[[RunSummary], None]

WEBHOOK_TIMEOUT_SECONDS = 10


def format_alert(summary: RunSummary) -> str:
    check_names = "".join(
        f"; {check.table_name}.{check.check_name}" for check in summary.failed_checks
    )
    return (
        f"{summary.layer} run {summary.run_id} on snapshot {summary.snapshot_id} ended as "
        f"{summary.status}: {summary.tables_loaded} tables loaded, {summary.tables_failed} failed, "
        f"{summary.tables_rejected} rejected, {len(summary.failed_checks)} checks failed{check_names}"
    )


def make_webhook_handler(url: str) -> AlertHandler:
    """Return a handler that posts the alert as `{"text": ...}`, the chat webhook payload format."""

    def post_alert(summary: RunSummary) -> None:
        body = json.dumps({"text": format_alert(summary)}).encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=WEBHOOK_TIMEOUT_SECONDS).close()

    return post_alert


def send_alert(summary: RunSummary, handlers: Iterable[AlertHandler] = ()) -> None:
    """Log and send an alert unless the run status is SUCCESS. Handler errors are only logged."""
    if summary.status == SUCCESS:
        return
    logger.warning(format_alert(summary), extra={"fields": {"run": summary.figures()}})
    for handler in handlers:
        try:
            handler(summary)
        except Exception:
            logger.exception("an alert for run %s could not be sent", summary.run_id)
