"""Populate the gender table from the name lookup service."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, isnull, lit, when

from voicetally.operators import genders
from voicetally.operators.genders import NameService, ServiceUnreachable
from voicetally.operators.recipients import current_names
from voicetally.sources.tables import WriteId
from voicetally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def quarantine_replies(warehouse: Warehouse, replies: DataFrame) -> None:
    """Append malformed replies to the quarantine table, skipping any already present."""
    quarantine = warehouse.quarantine
    dedup_keys = ["source", "record_id", "received_at"]
    new_records = genders.find_malformed_replies(replies).join(
        quarantine.read(), dedup_keys, "anti"
    )
    logger.info("unreadable replies: %d", quarantine.append(new_records))


def look_up_genders(
    warehouse: Warehouse, names: DataFrame, service: NameService
) -> DataFrame:
    """Look up each of the distinct `names` once and return the gender predictions received."""
    requests = genders.build_request_batches(names)
    replies = service(requests)
    quarantine_replies(warehouse, replies)
    requested_names = requests.select(explode("names").alias("name"))
    return genders.get_latest_predictions(genders.parse_replies(replies)).join(
        requested_names, "name", "semi"
    )


def rebuild(
    warehouse: Warehouse, service: NameService, write_id: WriteId | None = None
) -> None:
    """Overwrite the gender table with predictions for all current recipient names.

    If no service call succeeds, the table is left unchanged and a rerun retries the lookup.
    """
    table = warehouse.name_genders
    try:
        predictions = look_up_genders(
            warehouse, current_names(warehouse.recipients.read()), service
        )
    except ServiceUnreachable:
        logger.warning("gender table: kept, as no call to the name service succeeded")
        return
    row_count = table.replace(predictions, write_id)
    logger.info("gender table: %d rows, %d columns", row_count, len(table.schema))


def backfill_missing(warehouse: Warehouse, service: NameService) -> DataFrame:
    """Look up only the names without a known gender and insert those that are resolved.

    Returns every stored or requested name, with `source` set to "kept", "added" or
    "unresolved".
    """
    table = warehouse.name_genders
    existing = table.read().dropna(subset="gender")
    missing_names = current_names(warehouse.recipients.read()).join(
        existing, "name", "anti"
    )
    added_count = table.append(
        look_up_genders(warehouse, missing_names, service).filter("gender IS NOT NULL")
    )
    logger.info("gender table: %d names added", added_count)
    lookup_results = missing_names.join(
        table.read().dropna(subset="gender"), "name", "left"
    )
    source = when(isnull("gender"), "unresolved").otherwise("added")
    return existing.withColumn("source", lit("kept")).unionByName(
        lookup_results.withColumn("source", source)
    )
