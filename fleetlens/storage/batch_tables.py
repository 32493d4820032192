"""Single-writer Parquet tables with exactly-once batch commits.

Each batch is written to a folder named after its ID and committed by an atomic rename. The data and its
commit record therefore become visible together, and a batch replayed after a restart is skipped.

Every 16th commit also compacts the previous 15 into its folder, every 256th the previous 255, and so on.
Readers thus open few folders, and each row is rewritten only a few times over the life of the table.

A table may have numbered partitions, such as days, so that a batch reads only the partitions it touches.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.frames import create_literal_df, union_by_name
from fleetlens.operators.ordering import top_n_per_group
from fleetlens.storage.location import Location

BatchId = int | str


class _BatchTable:
    def __init__(
        self,
        folder: Location,
        schema: str,
        merge_every: int = 16,
        part: Column | None = None,
    ):
        """``part`` computes a row's partition number. It must have low cardinality, e.g. calendar days."""
        self._folder = folder
        self._part = (
            None
            if part is None
            else F.coalesce(part.cast("bigint"), F.lit(-1)).alias("part")
        )
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, is_live boolean, commit_no int"
        self._merge_every = merge_every
        self._known_batches: list[str] = []

    def batches(self) -> list[str]:
        """Return the committed batch IDs in commit order. Commit numbers start at 1."""
        batch_ids = list(self._known_batches)
        while new_folders := self._folder.glob(
            f"{len(batch_ids) + 1:09d}-*" if batch_ids else "[0-9]*"
        ):
            batch_ids += [folder.name.partition("-")[2] for folder in new_folders]
        self._known_batches = batch_ids
        return list(batch_ids)

    def has(self, batch_id: BatchId) -> bool:
        return str(batch_id) in self.batches()

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition numbers of the rows in ``df``."""
        return {row.part for row in df.select(self._part).distinct().collect()}

    def _commit(self, batch_id: BatchId, changes_df: DataFrame) -> None:
        if not re.fullmatch(r"[\w.-]+", str(batch_id)):
            raise ValueError(
                f"a batch id may hold only letters, digits, dots and dashes, unlike {batch_id!r}"
            )
        committed_ids = self.batches()
        if str(batch_id) in committed_ids:
            return
        commit_no = len(committed_ids) + 1
        changes_df = changes_df.withColumn("commit_no", F.lit(commit_no))
        if folders_to_compact := self._folders(
            after=commit_no - self._span(commit_no), through=commit_no - 1
        ):
            changes_df = self._merged(
                union_by_name([self._read(folders_to_compact), changes_df])
            )
        with (
            self._folder / f"{commit_no:09d}-{batch_id}"
        ).publishing() as staging_path:
            if self._part is None:
                changes_df.write.parquet(str(staging_path))
            else:
                changes_df.select("*", self._part).hint(
                    "rebalance", "part"
                ).write.partitionBy("part").parquet(str(staging_path))

    def _merged(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain when merging several commits."""
        return df

    def _span(self, commit_no: int) -> int:
        """Return the number of commits contained in this commit's folder."""
        return (
            1
            if commit_no % self._merge_every
            else self._merge_every * self._span(commit_no // self._merge_every)
        )

    def _folders(self, after: int = 0, through: int | None = None) -> list[Location]:
        """Return the minimal set of folders covering the commit range ``(after, through]``."""
        batch_ids, folders = self.batches(), []
        commit_no = len(batch_ids) if through is None else through
        while commit_no > after:
            folders.append(self._folder / f"{commit_no:09d}-{batch_ids[commit_no - 1]}")
            commit_no -= self._span(commit_no)
        return folders

    def _read(
        self, folders: Sequence[Location], parts: Collection[int] | None = None
    ) -> DataFrame:
        spark = self._folder.spark
        if parts is not None:
            partition_glob = f"part={{{','.join(map(str, parts))}}}"
            folders = [
                part for folder in folders for part in folder.glob(partition_glob)
            ]
        if not folders:
            return create_literal_df(spark, [], self._stored_schema)
        reader = spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folder.pattern for folder in folders))


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, batch_id: BatchId, df: DataFrame) -> None:
        """Append the rows, unless this batch is already committed."""
        self._commit(batch_id, df.selectExpr(*self._columns, "true AS is_live"))

    def read(
        self, before: BatchId | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to rows preceding a committed batch or to the given partitions."""
        through = None if before is None else self.batches().index(str(before))
        return self._read(self._folders(through=through), parts).selectExpr(
            *self._columns
        )

    def read_batch(self, batch_id: BatchId) -> DataFrame:
        """Read the rows appended by one batch."""
        commit_no = self.batches().index(str(batch_id)) + 1
        df = self._read(self._folders(after=commit_no - 1, through=commit_no))
        return df.filter(f"commit_no = {commit_no}").selectExpr(*self._columns)


class UpsertTable(_BatchTable):
    """A merge-on-read table with one current row per key. Key comparison is null-safe.

    Each batch writes only its changed rows, and readers select the latest row for each key.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        merge_every: int = 16,
        part: Column | None = None,
    ):
        """The partition expression ``part`` must depend only on the key."""
        super().__init__(folder, schema, merge_every, part)
        self._key = list(key)

    def upsert(
        self, batch_id: BatchId, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df``, unless this batch is already committed."""
        change_dfs = [df.selectExpr(*self._columns, "true AS is_live")]
        if removed is not None:
            change_dfs.append(removed.selectExpr(*self._key, "false AS is_live"))
        self._commit(batch_id, union_by_name(change_dfs))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, a DataFrame of some key columns.

        Only the partitions that ``matching`` touches are read.
        """
        folders = self._folders()
        history_df = self._read(
            folders,
            None if matching is None or self._part is None else self.parts_of(matching),
        )
        if matching is not None:
            keys_df = matching.toDF(*(f"_{name}" for name in matching.columns))
            join_condition = " AND ".join(
                f"{name} <=> _{name}" for name in matching.columns
            )
            history_df = history_df.join(keys_df, F.expr(join_condition), "left_semi")
        latest_df = self._merged(history_df) if len(folders) > 1 else history_df
        return latest_df.filter("is_live").selectExpr(*self._columns)

    def _merged(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, self._key, [F.desc("commit_no"), F.desc("is_live")], 1, "_age"
        ).drop("_age")
