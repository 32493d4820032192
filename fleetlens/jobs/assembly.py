"""Build a snapshot from the server's native tables, for databases that do not expose the fleetlens views.

The server normalizes repeated strings into dictionary tables, splits some rows across satellite tables, and has one
table per holder type and code list. Table names vary between versions, so the caller describes them in a layout::

    {"agent_events": [{"table": "log", "columns": {"event_time": "occurred"},
                       "attachments": [{"table": "users", "key": "id", "via": "user_id",
                                        "columns": {"username": "name"}}]}],
     "server_lookups": [{"table": "settings", "constants": {"kind": "setting", "locale_id": 1033}}, ...]}
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from fleetlens.functions import exact_column
from fleetlens.operators.frames import create_empty_df, union_by_name
from fleetlens.operators.grouping import find_first_invalid_key
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.session import run_in_parallel
from fleetlens.sinks.tables import write_table
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import Snapshot, SnapshotError, write_snapshot_metadata
from fleetlens.storage.location import PathLike
from fleetlens.storage.scratch import require_new_output_location


@dataclass(frozen=True)
class LookupTable:
    """A dictionary or satellite ``table`` with a unique ``key``, referenced by the parent table's foreign key ``via``.

    ``columns`` maps each snapshot column that this table supplies to its source column name.
    """

    table: str
    key: str
    via: str
    columns: Mapping[str, str]
    key_type: str = "bigint"


@dataclass(frozen=True)
class SourceTable:
    """A source ``table`` whose rows map one-to-one to rows of a snapshot table.

    Each column comes from a lookup table in ``attachments``, from ``constants`` (``None`` if the source lacks it), or
    from the table itself, with ``columns`` mapping snapshot column names to source names where they differ.
    """

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)
    attachments: Sequence[LookupTable] = ()


# Maps each snapshot table to the source tables that are unioned into it. Unlisted tables are read as is.
Layout = Mapping[str, Sequence[SourceTable]]


def layout_from_json(text: str) -> Layout:
    """Parse a JSON layout whose objects have the fields of :class:`SourceTable` and :class:`LookupTable`."""

    def parse_source_table(
        attachments: Sequence[dict] = (), **fields: object
    ) -> SourceTable:
        return SourceTable(
            **fields,
            attachments=[LookupTable(**attachment) for attachment in attachments],
        )

    try:
        return {
            name: [parse_source_table(**spec) for spec in specs]
            for name, specs in json.loads(text).items()
        }
    except (AttributeError, TypeError) as error:
        raise ValueError(f"the layout is not well formed: {error}") from error


def assemble_snapshot(
    source: Snapshot,
    layout: Layout,
    output: PathLike | None = None,
    server: str | None = None,
) -> Snapshot:
    """Join and union the tables of ``source`` (a directory or catalog) into a new snapshot, partitioning events by day.

    Lookup tables are left joined, so unmatched rows are kept with nulls. A missing table or column, a type mismatch or
    a duplicate lookup key raises an error identifying it before anything is written. The output directory is
    published only after all twelve tables are complete.
    """
    spark = source.spark
    target = require_new_output_location(source.spark, output, "snapshot")
    if unknown_tables := layout.keys() - TABLES.keys():
        raise ValueError(
            f"the layout describes {sorted(unknown_tables)}, but a snapshot's tables are {list(TABLES)}"
        )
    table_specs = [
        (name, spec)
        for name in TABLES
        for spec in layout.get(name, [SourceTable(name)])
    ]
    loaded_tables = run_in_parallel(
        spark, lambda entry: _load_source_table(source, *entry), table_specs
    )

    def build_table(name: str) -> DataFrame:
        joined_dfs = (
            join_lookups(*tables)
            for (dest, _), tables in zip(table_specs, loaded_tables)
            if dest == name
        )
        return union_by_name(
            [create_empty_df(spark, TABLES[name].schema), *joined_dfs]
        ).select(TABLES[name].schema.names)

    with target.publishing() as staging_dir:
        staged = Snapshot(spark, staging_dir, source.as_of)
        run_in_parallel(
            spark,
            lambda name: write_table(
                build_table(name), name, staged.location(name), staged.as_of
            ),
            TABLES,
        )
        write_snapshot_metadata(staging_dir, source.as_of, server or source.server)
    return Snapshot(spark, target)


def _load_source_table(
    source: Snapshot, name: str, spec: SourceTable
) -> tuple[DataFrame, *tuple[Lookup, ...]]:
    """Load and validate a source table and its lookup tables, renaming their columns to match the snapshot schema."""
    types = {column.name: column.dataType for column in TABLES[name].schema}
    derived = [
        *spec.constants,
        *(
            column
            for lookup_table in spec.attachments
            for column in lookup_table.columns
        ),
    ]
    for column, count in Counter([*spec.columns, *derived]).items():
        if count > 1 or column not in types:
            reason = (
                "more than once"
                if count > 1
                else "although a snapshot has no such column"
            )
            raise ValueError(
                f"the layout of {spec.table} gives {name}.{column} {reason}"
            )

    base_columns = {
        column: (spec.columns.get(column, column), dtype)
        for column, dtype in types.items()
        if column not in derived
    }
    lookups = []
    for index, lookup_table in enumerate(spec.attachments):
        join_key = f"_link{index}"
        key_type = DataType.fromDDL(lookup_table.key_type)
        base_columns[join_key] = (lookup_table.via, key_type)
        lookup_columns = {
            column: (source_name, types[column])
            for column, source_name in lookup_table.columns.items()
        }
        lookup_df = _read(
            source,
            lookup_table.table,
            lookup_columns | {join_key: (lookup_table.key, key_type)},
        )
        if duplicate := find_first_invalid_key(
            lookup_df.dropna(subset=join_key), [join_key]
        ):
            raise SnapshotError(
                f"{lookup_table.table}.{lookup_table.key} has the value {duplicate[join_key]} more than once"
            )
        lookups.append(Lookup(lookup_df, join_key))
    constants = (
        F.lit(value).cast(types[column]).alias(column)
        for column, value in spec.constants.items()
    )
    return _read(source, spec.table, base_columns).select("*", *constants), *lookups


def _read(
    source: Snapshot, table: str, columns: Mapping[str, tuple[str, DataType]]
) -> DataFrame:
    """Read a table with schema validation. ``columns`` maps each output column to its source name and data type."""
    schema = StructType(
        [
            StructField(source_name, dtype)
            for source_name, dtype in dict.fromkeys(columns.values())
        ]
    )
    return source.checked(table, schema).select(
        [exact_column(old).alias(new) for new, (old, _) in columns.items()]
    )
