"""Entry point for a daily scheduler: crawl the raw zone, then run curation with retries."""

import logging
from dataclasses import dataclass
from time import sleep

from orderlake.jobs import curation
from orderlake.lake import Lake
from orderlake.quality.gate import QualityGateError
from orderlake.sources.crawler import crawl
from orderlake.sources.partitioned import SchemaChangeError

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and exponential backoff settings for failed curation runs."""

    retries: int = 2
    first_wait_seconds: float = 30
    backoff: float = 2

    def waits(self) -> list[float]:
        """Return the delay in seconds before each retry."""
        return [
            self.first_wait_seconds * self.backoff**retry
            for retry in range(self.retries)
        ]


def run_scheduled(lake: Lake, run_id: str, policy: RetryPolicy = RetryPolicy()) -> int:
    """Refresh the raw table, curate, and return the number of orders the last attempt appended.

    Quality gate failures and rejected schema changes are not transient, so they are raised
    immediately. Other curation errors are retried. Retries never publish an order twice.
    """
    crawl(lake.raw, lake.raw_table)
    for delay in policy.waits():
        try:
            return curation.run_curation(lake, run_id, stamp_run=True)
        except (QualityGateError, SchemaChangeError):
            raise
        except Exception:
            _log.exception(
                "Curation run %s failed; trying again in %s seconds.", run_id, delay
            )
            sleep(delay)
    return curation.run_curation(lake, run_id, stamp_run=True)
