"""Text exports for users and downstream programs. Like any table, an export is replaced in full."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from voicetally.schemas import STRING
from voicetally.sources.tables import Table


class TextLines(Table):
    """Plain text export of a single string column, with one line per row."""

    file_format = "text"


class JsonLines(Table):
    """JSON Lines export, with one object per line."""

    file_format = "json"
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST"}


class Csv(Table):
    """CSV export with a header in each file and RFC 4180 quoting."""

    file_format = "csv"
    options = {
        "header": "true",
        "escape": '"',
        "emptyValue": "",
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }

    def read(self) -> DataFrame:
        """Read the export. Empty fields in non-nullable string columns become empty strings."""
        required_string_cols = [
            c.name for c in self.schema if c.dataType == STRING and not c.nullable
        ]
        return (
            super()
            .read()
            .withColumns(
                {name: coalesce(name, lit("")) for name in required_string_cols}
            )
        )


class NumberedTsv(Csv):
    """TSV export whose first column is a row index with an empty header."""

    options = Csv.options | {"sep": "\t"}

    def _conform(self, df: DataFrame) -> DataFrame:
        index_col = self.schema.names[0]
        indexed_df = df.withColumn(index_col, monotonically_increasing_id())
        return super()._conform(indexed_df).withColumnRenamed(index_col, "")
