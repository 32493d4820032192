"""Text files with Windows line ends, which all export formats are made of."""

from pyspark.sql import DataFrame, DataFrameWriter

from fleetlens.storage.location import Location

LINE_END = "\r\n"


def create_line_writer(lines: DataFrame) -> DataFrameWriter:
    """A UTF-8 text writer that never starts a second file in the same task and folder."""
    return lines.write.format("text").options(
        lineSep=LINE_END, maxRecordsPerFile=0, compression="none"
    )


def write_lines(
    lines: DataFrame, target: Location, extension: str, if_empty: str = ""
) -> None:
    """Publish a folder with a file for each partition that has lines, named after the folder and numbered in order."""
    stem = target.name.removesuffix(f".{extension}").lstrip("_.")
    with target.publishing() as draft, target.parent.drafting() as written:
        create_line_writer(lines).save(str(written))
        parts = [part for part in written.glob("part-*") if part.size() > 0]
        for part in parts:
            partition = int(part.name.split("-")[1])
            part.rename_to(draft / f"{stem}_{partition:07d}.{extension}")
        if not parts:
            (draft / f"{stem}_{0:07d}.{extension}").write_text(if_empty)
