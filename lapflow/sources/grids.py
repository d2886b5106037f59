"""Wide tables whose value columns share one type, with CSV I/O.

Spark plans each column separately and becomes unusably slow at a few thousand. A grid stores each row's values in
one array column and writes them as a single string, so planning time does not depend on its width.
"""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapflow.functions.arrays import array_literal

FIRST_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\n]*+)'
ROWS_PER_PARTITION_ID = 1 << 33


@dataclass(frozen=True)
class Grid:
    """A labeled matrix. ``lines`` has a row label column and a ``cells`` array with one number per ``columns`` item."""

    lines: DataFrame
    columns: list[str]

    @classmethod
    def read_csv(cls, spark: SparkSession, path: str, schema: StructType) -> "Grid":
        """Read a grid written by ``write_csv``, given the schema of its ``lines`` DataFrame."""
        label_field, cells_field = schema
        files_df = spark.read.text(path, wholetext=True)
        records_df = files_df.select(
            F.posexplode(
                F.regexp_extract_all(
                    "value", F.lit(FIRST_FIELD_PATTERN + r",[^\n]*+"), 0
                )
            )
        )
        header = records_df.where("pos = 0").first()
        raw_label = F.regexp_extract("col", f"^{FIRST_FIELD_PATTERN}", 0)
        label = F.replace(
            F.regexp_replace(raw_label, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        values = F.split(F.substr("col", F.length(raw_label) + 2), ",").try_cast(
            cells_field.dataType.simpleString()
        )
        parsed_df = records_df.where("pos > 0").select(
            F.when(raw_label != "", label).cast(label_field.dataType), values
        )
        return cls(
            parsed_df.toDF(*schema.names), header.col.split(",")[1:] if header else []
        )

    @property
    def heading(self) -> str:
        return self.lines.columns[0]

    def write_csv(self, path: str) -> None:
        """Write CSV files with headers to a new directory. Rows are sorted by label across files in name order."""
        label = F.col(self.heading).cast("string")
        quoted_label = F.concat(
            F.lit('"'), F.replace(label, F.lit('"'), F.lit('""')), F.lit('"')
        )
        csv_label = F.coalesce(
            F.when(label.rlike(r'\A\z|[",\r\n]'), quoted_label), label, F.lit("")
        )
        csv_line = F.concat_ws(
            ",", csv_label, F.array_join(F.col("cells").cast("array<string>"), ",", "")
        )
        is_first_in_partition = (
            F.monotonically_increasing_id() % ROWS_PER_PARTITION_ID == 0
        )
        header = F.when(is_first_in_partition, ",".join([self.heading, *self.columns]))
        self.lines.orderBy(self.heading).select(
            F.concat_ws("\n", header, csv_line)
        ).write.text(path)

    def cells(self) -> DataFrame:
        """Unpivot to long format, with one row per cell: ``row_label``, ``column_label`` and ``value``."""
        exploded_df = self.lines.select(
            F.col(self.heading).cast("string").alias("row_label"), F.posexplode("cells")
        )
        column_label = array_literal(self.columns, "array<string>")[F.col("pos")].alias(
            "column_label"
        )
        return exploded_df.select(
            "row_label", column_label, F.col("col").cast("double").alias("value")
        )

    def head(self, n_rows: int) -> pd.DataFrame:
        """Return the first ``n_rows`` rows, ordered by label, as a pandas DataFrame for display."""
        rows = self.lines.orderBy(self.heading).take(n_rows)
        return pd.DataFrame(
            [[label, *cells] for label, cells in rows],
            columns=[self.heading, *self.columns],
        )
