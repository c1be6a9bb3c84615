"""Repair the responses table using the latest pages."""

import logging

from pyspark.sql import DataFrame

from voicetally import schemas
from voicetally.operators import pages
from voicetally.operators.repair import mend_answers
from voicetally.sources.tables import WriteId, Table
from voicetally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def replaced_answers(warehouse: Warehouse) -> Table:
    """Return the backup table of original rows that repairs have deleted or overwritten."""
    folder = warehouse.folder("replaced_responses")
    return Table(warehouse.spark, folder, schemas.RESPONSES, schemas.ANSWER_PROVENANCE)


def repair_answers(warehouse: Warehouse, raw_pages: DataFrame) -> DataFrame:
    """Fix amounts, drop duplicate loads and backfill missing surveys; return each row's `action`.

    The replaced rows are backed up first, then the table is overwritten atomically.
    """
    table = warehouse.responses
    profiles = pages.filter_profiles(
        pages.read_pages(pages.get_latest_fetches(raw_pages))
    )
    parsed_answers = pages.answers(pages.sections(profiles))
    repaired, replaced = mend_answers(table.read_with_provenance(), parsed_answers)
    write_id = WriteId(table.name, table.version().number)
    replaced_count = replaced_answers(warehouse).append(replaced, write_id)
    logger.info(
        "repair: %d rows replaced, %d stored", replaced_count, table.replace(repaired)
    )
    return table.read_with_provenance().selectExpr(
        *table.schema.names, "repair AS action"
    )
