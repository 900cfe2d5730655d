"""Incremental curation of unprocessed raw files, with a quality gate."""

import uuid
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from orderlake.jobs.curation import (
    CURATION,
    get_extra_fields,
    filter_unpublished,
    add_run_id,
    cast_fields,
)
from orderlake.lake import Lake
from orderlake.operators.shaping import curate
from orderlake.quality.gate import QualityGateError, pass_gate
from orderlake.quality.rules import ORDER_RULES, RowCount, Rule
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.scratch import cached, materialize
from orderlake.streaming.batches import for_each_batch
from orderlake.streaming.running import run_available_now

# Skip the row count rule, since new files may contain only redelivered events.
INCREMENT_RULES = tuple(rule for rule in ORDER_RULES if not isinstance(rule, RowCount))


def curate_new_files(
    lake: Lake,
    run_id: str | None = None,
    rules: Sequence[Rule] = INCREMENT_RULES,
    stamp_run: bool = False,
) -> int:
    """Append unpublished orders from new raw files and return the number appended.

    A streaming checkpoint tracks processed files, so they are never read again. Published IDs are
    filtered out before validation, so an invalid late duplicate of a valid order cannot fail the
    quality gate. If the gate fails, the files stay pending and the next run retries them first.
    """
    run_id, extra_fields = run_id or uuid.uuid4().hex, get_extra_fields(lake)
    appended_counts, gate_errors = [], []

    def publish_batch(events: DataFrame, _batch_id: int) -> None:
        with cached(curate(cast_fields(events, extra_fields))) as curated_orders:
            orders = materialize(
                filter_unpublished(lake.curated, curated_orders), "increment"
            )
        try:
            pass_gate(
                orders,
                lake.quality_log(CURATION),
                f"{run_id}/{len(appended_counts)}",
                rules,
            )
        except QualityGateError as error:
            gate_errors.append(error)
            raise
        appended_counts.append(
            lake.curated.append(add_run_id(orders, run_id) if stamp_run else orders)
        )

    new_events = lake.raw.stream_events([*ORDER_FIELDS, *extra_fields.names])
    try:
        run_available_now(
            [
                for_each_batch(
                    new_events,
                    publish_batch,
                    lake.checkpoint("curate_new_files/events"),
                )
            ]
        )
    except StreamingQueryException:
        if gate_errors:
            raise gate_errors[0] from None
        raise
    return sum(appended_counts)
