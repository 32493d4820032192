"""CSV exports split into time windows, for an importer that limits the number of rows per file."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.operators.chunks import WindowBisector, RowCapExceeded
from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.sinks.csv import (
    to_csv_record,
    format_header_line,
    read_export,
    prepend_header,
)
from fleetlens.sinks.lines import create_line_writer
from fleetlens.storage.location import Location


@dataclass(frozen=True, order=True)
class Chunk:
    """A time window in a chunk plan, with the range of bins that it spans."""

    start: datetime
    end: datetime
    fits: bool
    first_bin: int
    end_bin: int

    @property
    def name(self) -> str:
        return f"{self.start:%Y%m%d-%H%M%S}_{self.end:%Y%m%d-%H%M%S}"


class ChunkedExport:
    """An export directory with one CSV file per window of a bisection plan, named after the window's bounds.

    Files are published atomically, so an interrupted export can be resumed by writing the missing chunks.
    A window that still exceeds the row cap is skipped rather than truncated.
    """

    def __init__(
        self,
        folder: Location,
        keyword: str,
        bisector: WindowBisector,
        plan_df: DataFrame,
    ):
        """Collect ``plan_df``, which has one row per window and is bounded by the period, not the data volume."""
        if bisector.shortest < timedelta(seconds=2):
            raise ValueError(
                "chunks are named to the second, so windows cannot be halved below that"
            )
        self._folder = folder
        self._keyword = keyword
        self._halving = bisector
        windows_df = plan_df.select(
            "chunk_start", "chunk_end", "fits", "first_bin", "end_bin"
        )
        self.chunks = sorted(Chunk(*row) for row in windows_df.collect())

    def too_large(self) -> list[str]:
        """Return the names of the chunks that exceed the row cap and cannot be split further."""
        return [chunk.name for chunk in self.chunks if not chunk.fits]

    def require_fit(self) -> None:
        """Raise :class:`RowCapExceeded` if any chunk exceeds the row cap."""
        if oversized_names := self.too_large():
            raise RowCapExceeded(
                f"{len(oversized_names)} of the shortest windows exceed the row cap, first {oversized_names[0]}"
            )

    def missing(self) -> list[Chunk]:
        """Return the chunks that are within the row cap and have not been written yet."""
        existing_paths = {str(file) for file in self._folder.glob("*.csv")}
        return [
            chunk
            for chunk in self.chunks
            if chunk.fits and str(self._file(chunk)) not in existing_paths
        ]

    def write(
        self,
        df: DataFrame,
        time_column: str,
        order: Sequence[ColumnOrName],
        headers: Mapping[str, str],
        at_most: int | None = None,
    ) -> None:
        """Write the missing chunks, up to ``at_most`` if given, in a single pass over ``df``.

        Rows are serialized to CSV before the shuffle. The single task for each chunk then only sorts and writes
        the records, and the row cap bounds its work.
        """
        if not (chunks := self.missing()[:at_most]):
            return
        bins_df = create_literal_df(
            df.sparkSession,
            [(chunk.name, chunk.first_bin, chunk.end_bin) for chunk in chunks],
            "chunk string, first_bin bigint, end_bin bigint",
        ).selectExpr("chunk", "explode(sequence(first_bin, end_bin - 1)) AS bin")
        binned_df = df.filter(self._halving.period.contains(time_column)).withColumn(
            "bin", self._halving.bin_of(time_column)
        )
        is_first_record = (
            F.row_number().over(Window.partitionBy("chunk").orderBy(*order)) == 1
        )
        lines_df = (
            join_lookups(binned_df, Lookup(bins_df, "bin"), how="inner")
            .withColumn("record", to_csv_record(df, headers))
            .select(
                "chunk",
                prepend_header(
                    F.col("record"), headers.values(), is_first_record
                ).alias("line"),
            )
        )

        with self._folder.drafting() as staging_dir:
            create_line_writer(lines_df).partitionBy("chunk").save(str(staging_dir))
            for chunk in chunks:
                if part_files := (staging_dir / f"chunk={chunk.name}").glob("part-*"):
                    (part_file,) = part_files
                    part_file.rename_to(self._file(chunk))
                else:
                    self._file(chunk).write_text(format_header_line(headers.values()))

    def read(self, headers: Mapping[str, str]) -> DataFrame:
        """Read the records written so far as string columns, adding each record's ``chunk_name``."""
        chunk_name = F.regexp_extract(
            "_metadata.file_name", r"(\d{8}-\d{6}_\d{8}-\d{6})\.csv$", 1
        )
        return read_export(self._folder, headers).withColumn("chunk_name", chunk_name)

    def _file(self, chunk: Chunk) -> Location:
        return self._folder / f"{self._keyword}_{chunk.name}.csv"
