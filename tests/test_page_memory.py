"""Python workers process pages in bounded batches at any partition size. Uses synthetic pages."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, get

from tests.helpers import collect_sorted_column
from voicetally.functions import markup
from voicetally.session import sql_settings


def test_arrow_page_batches_stay_under_five_megabytes(spark):
    @arrow_udf("bigint")
    def get_batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.array([pages.nbytes] * len(pages), pa.int64())

    pages_df = spark.range(2_000, numPartitions=1).selectExpr(
        "rpad(id, 10000, ' goat') AS html"
    )
    assert (
        max(
            collect_sorted_column(
                pages_df.select(get_batch_bytes("html").alias("bytes")), "bytes"
            )
        )
        < 5_000_000
    )


def test_large_batch_is_split_into_bounded_sub_batches():
    pages = [None, "", *(f"{number:10000}" for number in range(500)), None]
    sub_batches = [*markup._batch_pages(pa.array(pages))]
    assert [page for sub_batch in sub_batches for page in sub_batch] == pages
    assert max(map(len, sub_batches)) < 60


def test_parse_results_stay_aligned_with_pages_in_large_batch(spark):
    pages_df = spark.range(300, numPartitions=1).selectExpr(
        "id",
        "if(id % 7 = 0, NULL, rpad('<div class=a>' || id || '</div>', 10000)) AS html",
    )
    divs_col = markup.parse_page(col("html"), {"a": markup.by_class("a")}, "gone")
    text_col = markup.extract_span_text(col("divs.text"), get("divs.a", 0)["span"])
    with sql_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        text_by_id = dict(
            pages_df.withColumn("divs", divs_col).select("id", text_col).collect()
        )
    assert text_by_id == {n: str(n) if n % 7 else None for n in range(300)}
