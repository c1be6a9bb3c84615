"""Export the input lists for the page downloader."""

from pyspark.sql import DataFrame

from voicetally.operators import frontier
from voicetally.operators.recipients import completed_ids
from voicetally.schemas import BIGINT, STRING, table_schema
from voicetally.sources.exports import Csv, TextLines
from voicetally.sources.warehouse import Warehouse


def export_fetch_list(
    warehouse: Warehouse, id_ranges: DataFrame, url_prefix: str = frontier.PROFILE_URL
) -> TextLines:
    """Overwrite the fetch list with the URLs of the ids that are not completed."""
    export = TextLines(
        warehouse.spark, warehouse.folder("fetch_list"), table_schema(url=STRING)
    )
    export.replace(
        frontier.fetch_list(id_ranges, warehouse.recipients.read(), url_prefix)
    )
    return export


def export_completed_ids(warehouse: Warehouse, max_rows: int | None = None) -> Csv:
    """Overwrite the CSV of completed recipient ids, optionally limited to the lowest `max_rows`."""
    ids = completed_ids(warehouse.recipients.read())
    schema = table_schema(recipient_id=BIGINT)
    export = Csv(warehouse.spark, warehouse.folder("completed_ids"), schema)
    export.replace(
        ids if max_rows is None else ids.orderBy("recipient_id").limit(max_rows)
    )
    return export
