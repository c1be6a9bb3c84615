"""Streaming jobs that load records into the warehouse tables."""

from pyspark.sql import DataFrame

from voicetally import schemas
from voicetally.plans import loads
from voicetally.sources.tables import WriteId
from voicetally.sources.warehouse import Warehouse
from voicetally.streaming.runner import StreamJob


def build_payload_load_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that routes each queued record to its target table or to quarantine.

    Records can be redelivered at any time, even after a batch load has processed them, so
    deduplication uses the payload log shared by all loads rather than streaming state.
    """

    def write_batch(payloads: DataFrame, _: WriteId) -> None:
        loads.append_valid_payloads(warehouse, loads.record(warehouse, payloads))

    return StreamJob(
        schemas.LOAD_PAYLOADS,
        write_batch,
        lambda: loads.describe_destinations(warehouse),
    )


def build_recipient_upsert_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts each recipient's latest snapshot, regardless of arrival order."""
    recipients = warehouse.live_recipients
    return StreamJob(schemas.RECIPIENTS, recipients.merge, recipients.read)
