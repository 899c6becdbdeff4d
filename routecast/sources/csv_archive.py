"""Restore a download folder from its archive, a table of ``(file_path, line_no, line_text)``.

The restored directory tree keeps the original paths, with two exceptions that ``RestoredFolder`` reverses on read.
Each file is written by a single task, so a large file ``NAME`` continues in chunks under
``~rest-of-NAME/first_line=N/``. Characters that Spark rejects in a name, or that would allow path traversal, are
percent-encoded; an empty name becomes ``~``.
"""

import posixpath
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lag,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from routecast.schema import LONG
from routecast.sources import files
from routecast.sources.csv_folder import CsvFolder
from routecast.workspace import new_work_folder

_REST_MARK, _EMPTY_NAME = "~rest-of-", "~"
_UNSAFE_CHARACTER = re.compile(r"^\.(?=\.?$)|^_(?=spark_metadata$)|[~%+:\x00-\x1f]")
_MIN_LINES_PER_PIECE = 20_000
_MAX_LINES_PER_PIECE = 2_000_000
_CHUNKS_PER_CORE = 4
_CONCURRENT_RENAMES = 8


class RestoredFolder(CsvFolder):
    """A download folder populated by ``RestoredFiles``. Reads return the archived file paths and line numbers."""

    def _wanted(
        self, reader: DataFrameReader | DataStreamReader, roots: str | list[str]
    ) -> DataFrame:
        # Spark pushes the path filter down to the file listing, so no other file is opened.
        file_path, _ = self._origin_of(self._place_of("_metadata.file_path"))
        return reader.text(roots).filter(
            substring_index(file_path, "/", -1) == self.file_name
        )

    def _origin_of(self, relative_path: Column) -> tuple[Column, Column]:
        chunk_pattern = f"{_REST_MARK}([^/]+)/first_line=([0-9]+)/[^/]+$"
        file_path = url_decode(
            replace(
                regexp_replace(relative_path, chunk_pattern, "$1"), lit(_EMPTY_NAME)
            )
        )
        return file_path, coalesce(
            regexp_extract(relative_path, chunk_pattern, 2).try_cast(LONG), lit(1)
        )


class RestoredFiles:
    """Archived files that Spark has written to a staging folder, each ready to be moved into place atomically."""

    def __init__(self, lines: DataFrame, lines_per_piece: int | None = None) -> None:
        self._spark = lines.sparkSession
        self._staging = new_work_folder(self._spark, "restored-files")
        line_no = col("line_no")
        chunks_df = (
            lines.filter(line_no >= 1)
            .withColumn(
                "first_line",
                line_no
                - (line_no - 1) % (lines_per_piece or _balanced_chunk_size(lines)),
            )
            .withColumns(
                {"file": xxhash64("file_path"), "is_rest": col("first_line") > 1}
            )
        )
        _write_chunks(chunks_df, self._staging)
        # Collect one entry per file, regardless of chunk count: a file can only get its final name through a rename.
        by_file = chunks_df.groupBy("file_path", "file")
        manifest_df = by_file.agg(
            (~F.min("is_rest")).alias("has_start"), F.max("is_rest").alias("has_rest")
        )
        self._listing = sorted(manifest_df.toLocalIterator())

    def deliver(
        self, folder: RestoredFolder, batch_index: int = 0, num_batches: int = 1
    ) -> None:
        """Move staged files into ``folder``: all by default, or every ``num_batches``-th from ``batch_index`` on."""
        files.make_folder(self._spark, folder.path)

        def move_staged_file(entry: Row) -> None:
            *parents, name = map(_escape_file_name, entry.file_path.split("/"))
            staging_path = f"{self._staging}/file={entry.file}"
            parent = posixpath.join(folder.path, *parents)
            if entry.has_rest:
                files.move(
                    self._spark,
                    f"{staging_path}/is_rest=true",
                    f"{parent}/{_REST_MARK}{name}",
                )
            if entry.has_start:
                first_chunk_dir = f"{staging_path}/is_rest=false/first_line=1"
                files.move(
                    self._spark,
                    f"{first_chunk_dir}/{files.find_last_file_name(self._spark, first_chunk_dir, 'part-*')}",
                    f"{parent}/{name}",
                )
            else:
                files.write_text(self._spark, f"{parent}/{name}", "")

        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(pool.map(move_staged_file, self._listing[batch_index::num_batches]))


def _balanced_chunk_size(lines: DataFrame) -> int:
    """Return a chunk size, in lines, that keeps all cores busy even when file sizes are skewed."""
    num_chunks = _CHUNKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    return min(
        max(lines.count() // num_chunks, _MIN_LINES_PER_PIECE), _MAX_LINES_PER_PIECE
    )


def _write_chunks(chunks_df: DataFrame, folder: str) -> None:
    """Write one text file per chunk, padding gaps with empty lines to preserve line numbers."""
    chunk_key = ("file", "is_rest", "first_line")
    previous_line_no = lag("line_no").over(
        Window.partitionBy(*chunk_key).orderBy("line_no")
    )
    gap = col("line_no") - coalesce(previous_line_no + 1, "first_line")
    padded_df = chunks_df.withColumn(
        "text", concat(repeat(lit("\n"), gap.cast("int")), "line_text")
    )
    writer = (
        padded_df.sortWithinPartitions(*chunk_key, "line_no")
        .select(*chunk_key, "text")
        .write
    )
    writer.partitionBy(*chunk_key).option("maxRecordsPerFile", 0).text(
        folder, compression="none"
    )


def _escape_file_name(name: str) -> str:
    return (
        _UNSAFE_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", name)
        or _EMPTY_NAME
    )
