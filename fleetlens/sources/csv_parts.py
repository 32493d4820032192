"""Split large CSV files at record boundaries so they can be parsed in parallel.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell where a record begins.
Raw lines can be read in blocks, though. For each block, we compute whether it ends inside a quoted field for both
starting states (inside and outside quotes). Scanning these summaries in order locates each block's first record.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetlens.operators.frames import create_literal_df, union_by_name
from fleetlens.storage.location import Location
from fleetlens.storage.scratch import materialize, new_scratch_location, scratch_scope

# A complete field, quoted only if it starts with a quote. Spark also ends a quoted or empty field at a bare LF.
_FIELD_PATTERN = r'(?>(?:"[^"]*+")++(?!")[^,\n]*+|[^",\n][^,]*+|)'

# Splitting copies the data, so files of up to this many blocks are not split.
_MAX_UNSPLIT_BLOCKS = 2


def split_csv_files(
    files: Sequence[Location], headers: Sequence[str], line_end: str
) -> list[list[Location]]:
    """Return, for each file, CSV parts that each have a header and together hold its records byte for byte.

    A small file is its own only part. Larger files are split into compressed scratch files, each holding about
    ``spark.sql.files.maxPartitionBytes`` of uncompressed text.
    """
    max_unsplit_bytes = (
        _MAX_UNSPLIT_BLOCKS
        * files[0].spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    large_files = [file for file in files if file.size() > max_unsplit_bytes]
    parts_by_file = {file: [] for file in large_files}
    for file, part in (
        _write_parts(large_files, headers, line_end) if large_files else ()
    ):
        parts_by_file[file].append(part)
    return [parts_by_file.get(file, [file]) for file in files]


def _write_parts(
    files: Sequence[Location], headers: Sequence[str], line_end: str
) -> list[tuple[Location, Location]]:
    """Write the records that start in each block as one part file. Collects one row per block to the driver."""
    spark = files[0].spark
    output_dir = new_scratch_location(spark)
    header = ",".join('"' + name.replace('"', '""') + '"' for name in headers)
    with scratch_scope(spark):
        lines_df = materialize(
            union_by_name(
                _read_lines_with_quote_state(file, file_no, line_end)
                for file_no, file in enumerate(files)
            )
        )
        blocks = sorted(_summarize_blocks(lines_df).collect())
        split_points_df = create_literal_df(
            spark,
            _iter_split_points(blocks),
            "file_no int, block long, opening long, own int, earlier int",
        )
        assigned_df = lines_df.join(
            F.broadcast(split_points_df), ["file_no", "block"]
        ).select(
            F.expr("if(line_no >= opening, own, earlier) AS part"),
            "block",
            "line_no",
            F.concat(
                F.when(
                    F.expr("block > 0 AND line_no = opening"), header + line_end
                ).otherwise(""),
                "value",
            ),
        )
        sorted_df = assigned_df.repartitionById(
            len(blocks), "part"
        ).sortWithinPartitions("block", "line_no")
        writer = sorted_df.drop("part", "block", "line_no").write.option(
            "maxRecordsPerFile", 0
        )
        writer.text(str(output_dir), compression="gzip", lineSep=line_end)
    return [
        (files[blocks[int(part.name.split("-")[1])].file_no], part)
        for part in output_dir.glob("part-*")
    ]


def _read_lines_with_quote_state(
    file: Location, file_no: int, line_end: str
) -> DataFrame:
    """Read lines, flagging whether each ends inside quotes when it starts outside (``opens``) or inside (``stays``)."""

    def ends_in_quotes(text: Column) -> Column:
        return ~text.rlike(rf"\A{_FIELD_PATTERN}(?:[,\n]{_FIELD_PATTERN})*+\z")

    return file.spark.read.text(file.pattern, lineSep=line_end).select(
        F.lit(file_no).alias("file_no"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        ends_in_quotes(F.col("value")).alias("opens"),
        ends_in_quotes(F.concat(F.lit('"'), "value")).alias("stays"),
        "value",
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Aggregate the quote state of each block.

    ``certain`` is the end state of the last line whose end state does not depend on its start state, and ``flips``
    counts the later lines that toggle the state. Together they determine whether the block ends inside quotes.
    """
    return (
        lines_df.groupBy("file_no", "block")
        .agg(
            F.expr("min(line_no) AS first_line"),
            F.expr("min(line_no) FILTER (WHERE NOT stays) AS first_closing"),
            F.expr("max(line_no) FILTER (WHERE opens = stays) AS last_certain"),
            F.expr("max_by(opens, line_no) FILTER (WHERE opens = stays) AS certain"),
            F.expr("collect_list(line_no) FILTER (WHERE opens AND NOT stays) AS flips"),
        )
        .withColumn(
            "flips",
            F.expr(
                "size(filter(flips, line_no -> line_no > coalesce(last_certain, -1)))"
            ),
        )
    )


def _iter_split_points(blocks: Sequence[Row]) -> Iterator[tuple]:
    """Yield each block's key, the line that starts its part (if any), that part's ID, and the previous part's ID."""
    in_quotes, previous_part_id = False, 0
    for part_id, block in enumerate(blocks):
        in_quotes = in_quotes and block.block > 0
        if not in_quotes:
            start_line = block.first_line
        else:
            start_line = (
                None if block.first_closing is None else block.first_closing + 1
            )
        yield block.file_no, block.block, start_line, part_id, previous_part_id
        previous_part_id = previous_part_id if start_line is None else part_id
        in_quotes = (in_quotes if block.certain is None else block.certain) != (
            block.flips % 2 == 1
        )
