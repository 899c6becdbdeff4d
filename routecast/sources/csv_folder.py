"""Find the CSV exports in a download folder and read their lines.

Lines are numbered without shuffling or caching them. Spark reads a large file in splits, and its generated ids are
consecutive within a task: ``row_no`` is set on every line, ``filled_no`` only on non-empty lines. A first pass counts
the lines in each split; each number is then computed as the generated id plus a per-split offset.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from routecast.functions.csv_text import get_line_error
from routecast.operators.csv_lines import filter_data_lines
from routecast.operators.frames import with_struct_fields
from routecast.operators.joins import MeasuredTable, join_lookup_table
from routecast.schema import EXPORT_FILE_NAME
from routecast.sources import files
from routecast.workspace import checkpoint_dataframe, pin_scan_partitions

_SPLIT_KEY = ("location", "split_start")

# The offset table has one small row per split. Even at a million rows, broadcasting it is far cheaper than shuffling
# the lines.
_MAX_SHIFT_BYTES = 512 << 20


@dataclass(frozen=True)
class ValidatedLines:
    """All input ``lines``, plus the data lines split into valid (``sound``) and invalid ones (with a ``fault``)."""

    lines: DataFrame
    sound: DataFrame
    faulty: DataFrame
    data_line_count: int


@dataclass(frozen=True)
class CsvFolder:
    """A recursive reader for files named ``file_name`` under ``path``, regardless of subfolder names."""

    spark: SparkSession
    path: str
    file_name: str = EXPORT_FILE_NAME
    max_batch_bytes: int = 1 << 40

    def __post_init__(self) -> None:
        if self.file_name.startswith(("_", ".")):
            raise ValueError(
                f"Spark reads no file whose name starts with a dot or an underscore: {self.file_name}"
            )

    def lines(self) -> DataFrame:
        """Read the files as ``(file_path, line_no, line_text, position)`` rows.

        ``position`` is the zero-based index among a file's data lines, which are the non-empty lines after line 1.
        """
        raw_df = _with_row_ids(self._scan_all())
        return _with_line_numbers(
            raw_df, self._shifts(_compute_split_stats(raw_df))
        ).drop("row_no")

    def checked(self, batch: DataFrame | None = None) -> ValidatedLines:
        """Validate and count all ``lines``, or those of a ``scan_stream`` micro-batch, in a single pass."""
        raw_df = _with_row_ids(self._scan_all() if batch is None else batch)
        validated_df = with_struct_fields(
            raw_df, struct(get_line_error("line_text").alias("fault"))
        )
        reject = when(
            isnotnull("fault") & isnotnull("filled_no"),
            struct("row_no", "line_text", "fault"),
        )
        stats_df = checkpoint_dataframe(
            _compute_split_stats(validated_df, reject.alias("reject"))
        )
        offsets = self._shifts(stats_df)

        rejects_df = stats_df.filter("reject IS NOT NULL").selectExpr(
            *_SPLIT_KEY, "reject.*", "last_filled_no AS filled_no"
        )
        lines_df = _with_line_numbers(raw_df, offsets)
        invalid_df = filter_data_lines(_with_line_numbers(rejects_df, offsets, "fault"))
        valid_df = join_lookup_table(
            filter_data_lines(lines_df),
            rejects_df.select("row_no"),
            ["row_no"],
            ["row_no"],
            how="anti",
        )
        return ValidatedLines(
            lines_df.drop("row_no"),
            valid_df,
            invalid_df,
            offsets.rows.agg(F.sum("data_lines")).first()[0] or 0,
        )

    def hidden_folders(self) -> list[str]:
        """List the hidden folders that contain matching files. Spark reads them only if given their paths."""
        return files.hidden_folders(self.spark, self.path, holding=self.file_name)

    def scan_stream(self, hidden_folders: list[str]) -> DataFrame:
        """Stream the lines of each new file, regardless of its timestamp, including files in ``hidden_folders``."""
        reader = self.spark.readStream.options(
            maxFileAge=files.UNLIMITED_FILE_AGE, maxBytesPerTrigger=self.max_batch_bytes
        )
        # A file stream accepts a single glob, and Hadoop unescapes its brace alternatives twice.
        alternatives = "".join(
            f",/{files.escape_glob(files.escape_glob(folder))}"
            for folder in hidden_folders
        )
        return self._scan(
            reader,
            files.escape_glob(self.path)
            + (f"{{/{alternatives}}}" if alternatives else ""),
        )

    def _scan_all(self) -> DataFrame:
        roots = [
            self.path,
            *(f"{self.path}/{folder}" for folder in self.hidden_folders()),
        ]
        return self._scan(self.spark.read, [files.escape_glob(root) for root in roots])

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, roots: str | list[str]
    ) -> DataFrame:
        return self._wanted(
            reader.option("recursiveFileLookup", True), roots
        ).selectExpr(
            "_metadata.file_path AS location",
            "_metadata.file_block_start AS split_start",
            "value AS line_text",
        )

    def _wanted(
        self, reader: DataFrameReader | DataStreamReader, roots: str | list[str]
    ) -> DataFrame:
        return reader.text(roots, pathGlobFilter=files.escape_glob(self.file_name))

    def _shifts(self, stats_df: DataFrame) -> MeasuredTable:
        """Return each split's file path and its two id offsets, both derived from cumulative line counts."""
        file_path, first_line = self._origin_of(self._place_of("location"))
        cumulative_window = Window.partitionBy("file_path", "location").orderBy(
            "split_start"
        )
        has_header = (col("last_line") == col("lines")) & col("starts_filled")
        last_position = (
            F.sum("data_lines").over(
                Window.partitionBy("file_path").orderBy("last_line")
            )
            - 1
        )
        offsets_df = (
            stats_df.groupBy(*_SPLIT_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in ("lines", "filled_lines")),
                *(
                    F.max(name).alias(name)
                    for name in ("last_row_no", "last_filled_no")
                ),
                min_by("starts_filled", "first_row_no").alias("starts_filled"),
            )
            .withColumn("file_path", file_path)
            # Repartition once so that both windows share a single shuffle.
            .repartition("file_path")
            .withColumn(
                "last_line", first_line - 1 + F.sum("lines").over(cumulative_window)
            )
            .withColumn("data_lines", col("filled_lines") - has_header.cast("int"))
            .select(
                *_SPLIT_KEY,
                "file_path",
                "data_lines",
                (col("last_line") - col("last_row_no")).alias("line_shift"),
                (last_position - col("last_filled_no")).alias("position_shift"),
            )
        )
        return MeasuredTable.of(offsets_df, _MAX_SHIFT_BYTES)

    def _origin_of(self, relative_path: Column) -> tuple[Column, Column]:
        """Return the logical path and first line number of the file at ``relative_path``."""
        return relative_path, lit(1)

    def _place_of(self, uri_column: str) -> Column:
        """Convert the file URI in ``uri_column`` to a path relative to this folder."""
        uri_path = regexp_replace(uri_column, r"\A[^:/]+:(//[^/]*)?", "")
        path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
        root = files.absolute_path(self.spark, self.path).rstrip("/")
        return substr(path, lit(len(root) + 2))


def _with_row_ids(df: DataFrame) -> DataFrame:
    non_empty_id = when(col("line_text") != "", monotonically_increasing_id())
    return pin_scan_partitions(
        df.withColumns(
            {"row_no": monotonically_increasing_id(), "filled_no": non_empty_id}
        )
    )


def _compute_split_stats(df: DataFrame, *extra_group_columns: Column) -> DataFrame:
    return df.groupBy(*_SPLIT_KEY, *extra_group_columns).agg(
        count("row_no").alias("lines"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        count("filled_no").alias("filled_lines"),
        F.max("filled_no").alias("last_filled_no"),
        min_by(isnotnull("filled_no"), "row_no").alias("starts_filled"),
    )


def _with_line_numbers(
    df: DataFrame, offsets: MeasuredTable, *extra_columns: str
) -> DataFrame:
    joined_df = offsets.joined_to(df, _SPLIT_KEY, ["row_no"])
    line_no = "row_no + line_shift AS line_no"
    position = "filled_no + position_shift AS position"
    return joined_df.selectExpr(
        "file_path", line_no, "line_text", position, "row_no", *extra_columns
    )
