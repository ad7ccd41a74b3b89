"""CSV exports for spreadsheets and mapping tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recenso.functions.delimited import split_cells
from recenso.functions.text import quote_literal
from recenso.operators.grouping import aggregate
from recenso.operators.ordered import running_sums, sort_columns
from recenso.session import materialize, new_output_path, summary_frame
from recenso.sources.files import concatenate, escape_glob, glob_paths
from recenso.sources.multiline import join_lines, read_lines

_DIALECT = {"header": True, "sep": ",", "escape": '"', "lineSep": "\n"}
_VERBATIM_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Export:
    """A `<name>.csv` folder of UTF-8 part files, with rows sorted by `order`.

    Small results produce one part file and large results several, each with a header.
    Reading the parts in file name order preserves the global sort order.
    """

    name: str
    order: tuple[str, ...]

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.csv"

    def write(self, df: DataFrame, folder: str | None = None) -> DataFrame:
        """Write `df`, overwriting any existing export, and return the sorted DataFrame.

        Text is written verbatim and nulls become empty cells. The input is materialized once because
        the sort's sampling, the write and the caller all read it.
        """
        df = materialize(df)
        # A single-partition result can be sorted without a shuffle.
        sort = df.sortWithinPartitions if df.rdd.getNumPartitions() == 1 else df.orderBy
        sorted_df = sort(*sort_columns(self.order))
        sorted_df.write.csv(
            self.path(folder or new_output_path(df.sparkSession)),
            mode="overwrite",
            **_DIALECT,
            **_VERBATIM_OPTIONS,
        )
        return sorted_df

    def join_parts(self, spark: SparkSession, folder: str, target_folder: str) -> str:
        """Concatenate the export in `folder` into a single `<name>.csv` with one header, and return its path.

        Rows are already sorted and formatted in parallel, so the single writer only has to copy bytes.
        """
        first_part, *other_parts = glob_paths(spark, self.path(folder), "part-*.csv")
        header_bytes = (
            len(spark.read.text(escape_glob(first_part)).first().value.encode()) + 1
            if other_parts
            else 0
        )
        concatenate(
            spark,
            [(first_part, 0), *((part, header_bytes) for part in other_parts)],
            self.path(target_folder),
        )
        return self.path(target_folder)

    def read(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> DataFrame:
        """Read the export with the given schema, failing on any record that doesn't conform."""
        return spark.read.csv(
            escape_glob(self.path(folder)),
            schema,
            multiLine=True,
            mode="FAILFAST",
            **_DIALECT,
        )

    def read_numbered(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> DataFrame:
        """Read the export and add `line_no`, a one-based record number across all part files.

        Each file is read sequentially by one task, so numbering needs only per-file record counts and no sort.
        """
        records = self.read(spark, folder, schema)
        position_exprs = [
            "_metadata.file_name AS _file",
            "monotonically_increasing_id() AS _id",
        ]
        indexed = materialize(records.selectExpr("*", *position_exprs))
        # Safe to collect: the writer produces at most one file per shuffle partition.
        file_stats = sorted(
            aggregate(
                indexed, ["_file"], first_id="min(_id)", records="count(*)"
            ).collect()
        )
        offsets, next_line = [], 1
        for file, first_id, count in file_stats:
            offsets.append((file, next_line - first_id))
            next_line += count
        offsets_df = F.broadcast(
            summary_frame(spark, offsets, "_file string, _shift bigint")
        )
        return indexed.join(offsets_df, "_file").selectExpr(
            "_id + _shift AS line_no", *records.columns
        )


def read_cells(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read single-file exports as (file, line_no, cells) records. The header is line 0; empty cells become null."""
    records = join_lines(
        read_lines(spark, list(map(escape_glob, files))), _DIALECT["sep"]
    ).selectExpr("*", "1L AS records")
    cells_expr = f"transform({split_cells('value', quote_literal(_DIALECT['sep']))}, cell -> nullif(cell, '')) AS cells"
    numbered = running_sums(records, ["file"], ["split", "line"], ["records"])
    return numbered.selectExpr("file", "records_before AS line_no", cells_expr)
