"""Fixity audits of web archive replicas using Merkle trees (Merkle, 1987).

Each file has a tree whose leaves are its records and whose internal nodes each hash a contiguous range of the file.
Range boundaries are derived from record ids and offsets are never hashed, so modified, inserted or deleted bytes
affect only their own branch, even if they shift the rest of the file. Each replica is read once to build its trees.
The audit then uses only hashes: it compares the roots and descends through mismatched nodes down to the records.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.warc import WarcMember, map_warc_files
from fleetlens.operators.frames import union_by_name
from fleetlens.storage.location import PathLike
from fleetlens.storage.scratch import materialize

# Average records per node at each level above the leaves. The last value is large enough for the root to span any file.
RECORDS_PER_NODE = (2**6, 2**12, 2**128)

_TREE_SCHEMA = (
    "file string, level int, name binary, parent binary, previous binary,"
    " offset long, length long, digest binary, readable boolean, url string"
)

# Name of a file's first range at every level, and the ``previous`` value of its first record.
_START_SENTINEL = b""


def build_merkle_trees(
    spark: SparkSession, replicas: Mapping[str, PathLike]
) -> DataFrame:
    """Return the Merkle tree nodes of every file in each replica directory. They can be persisted for later audits.

    The columns are ``replica``, ``file``, ``level`` (0 for records), ``name``, ``parent`` (the parent's name),
    ``offset``, ``length``, ``digest`` and ``readable`` (false if the node covers any corrupt bytes). Leaves also have
    ``url`` and ``previous``, the name of the preceding readable record.
    """
    return union_by_name(
        map_warc_files(
            spark, directory, _tree, _TREE_SCHEMA, batch_rows=4096
        ).withColumn("replica", F.lit(name))
        for name, directory in replicas.items()
    )


def _tree(members: Iterator[WarcMember]) -> Iterator[dict]:
    nodes = list(_build_leaf_nodes(members))
    for level, records_per_node in enumerate(RECORDS_PER_NODE, 1):
        children_by_parent, parent_name = {}, _START_SENTINEL
        for node in nodes:
            if (
                node["may_open"]
                and int.from_bytes(node["name"]) % records_per_node == 0
            ):
                parent_name = node["name"]
            children_by_parent.setdefault(parent_name, []).append(node)
            yield node | {"parent": parent_name}
        nodes = [
            _build_parent_node(level, name, children)
            for name, children in children_by_parent.items()
        ]
    yield from nodes


def _build_leaf_nodes(members: Iterator[WarcMember]) -> Iterator[dict]:
    """Yield leaves, naming records by id and occurrence number, and corrupt ranges by the preceding readable record."""
    key_counts, previous = Counter(), _START_SENTINEL
    for member in members:
        readable = member.record is not None
        key = (
            (member.header("WARC-Record-ID") or member.digest.hex())
            if readable
            else f"after {previous.hex()}"
        )
        key_counts[key] += 1
        name = hashlib.sha256(f"{key} {key_counts[key]}".encode()).digest()[:16]
        yield {
            **{
                "level": 0,
                "name": name,
                "previous": previous,
                "offset": member.offset,
                "length": member.length,
            },
            **{"digest": member.digest, "readable": readable, "may_open": readable},
            "url": member.header("WARC-Target-URI"),
        }
        previous = name if readable else previous


def _build_parent_node(level: int, name: bytes, children: list[dict]) -> dict:
    content = b"".join(
        child.get("previous", b"") + child["name"] + child["digest"]
        for child in children
    )
    return {
        "level": level,
        "name": name,
        "may_open": True,
        "offset": children[0]["offset"],
        "length": sum(child["length"] for child in children),
        "digest": hashlib.sha256(bytes([level]) + content).digest(),
        "readable": all(child["readable"] for child in children),
    }


def audit_replicas(spark: SparkSession, replicas: Mapping[str, PathLike]) -> DataFrame:
    """Find all records that differ between replica directories of ``*.warc.gz`` files. See :func:`compare_trees`."""
    # Rebalance so that tasks don't each write a small file per level. Spark still splits large levels by size.
    trees = build_merkle_trees(spark, replicas).hint("rebalance", "level")
    return compare_trees(materialize(trees, partition_by=["level"]), list(replicas))


def compare_trees(trees: DataFrame, replicas: list[str]) -> DataFrame:
    """Compare Merkle trees top-down and return a finding per replica for each mismatched record.

    Each replica votes for its version of a record, or for the record's absence. It abstains if its bytes are
    unreadable, or if it is missing a file that at least half of the replicas have. Returns ``file``, ``offset``
    (falling back to another replica's), ``replica``, ``length``, ``url`` (from any readable copy) and ``finding``:

    * ``intact``: this version has a strict majority of the votes and can be used to repair the others;
    * ``moved``: this is the majority version, but it follows a different record than in most copies;
    * ``altered`` or ``missing``: the replica differs from the majority version, or lacks the record;
    * ``extra`` or ``absent``: the majority voted for absence, and the replica has the record or correctly lacks it;
    * ``disputed``: there is no majority;
    * ``unreadable``: the bytes at the record's position are not a valid record. Corrupt bytes are reported even if
      they match no known record or are identical in all replicas.

    Returns no rows if the replicas match or are empty.
    """
    trees = trees.filter(F.col("replica").isin(replicas))
    nodes = roots = trees.filter(F.col("level") == len(RECORDS_PER_NODE))
    for level in reversed(range(len(RECORDS_PER_NODE))):
        all_match = F.expr(
            f"count_if(readable) = {len(replicas)} AND min(digest) = max(digest) AS agrees"
        )
        mismatches = (
            nodes.groupBy("file", F.col("name").alias("parent"))
            .agg(all_match)
            .filter("NOT agrees")
        )
        nodes = trees.filter(F.col("level") == level).join(
            materialize(mismatches), ["file", "parent"], "left_semi"
        )
    replicas_by_file = roots.groupBy("file").agg(
        F.collect_list("replica").alias("keepers")
    )
    leaves = materialize(nodes.join(replicas_by_file, "file"))

    records = _align_records_by_replica(leaves.filter("readable"), replicas)
    corrupt_ranges = leaves.filter("NOT readable").selectExpr(
        "file", "replica", "previous AS gap", "struct(offset, length, name) AS damage"
    )
    return _build_audit_findings(
        records.join(corrupt_ranges, ["file", "replica", "gap"], "full"), len(replicas)
    )


def _align_records_by_replica(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Return one row per record and replica, with the replica's copy in ``own``.

    If the replica lacks the record, ``gap`` names the last preceding record that it does have. Each window partition
    covers at most one file, whose records already fit in a single task when its tree was built.
    """
    file_window = Window.partitionBy("file", "holder").orderBy("offset")
    replica_window = Window.partitionBy("file", "holder", "replica").orderBy("offset")
    common_name = F.when(F.size("holders") == F.size("keepers"), F.col("name"))
    missing_name = F.when(~F.array_contains("holders", F.col("replica")), F.col("name"))
    is_gap_start = missing_name.isNotNull() & ~F.lag(missing_name).over(
        replica_window
    ).eqNullSafe(F.col("previous"))
    return (
        records.withColumnRenamed("replica", "holder")
        .withColumn(
            "holders", F.collect_list("holder").over(Window.partitionBy("file", "name"))
        )
        .withColumn(
            "follows",
            F.last(common_name, True).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("replica", F.explode(F.lit(replicas)))
        .withColumn("gap", F.when(is_gap_start, F.col("previous")))
        .withColumn(
            "gap",
            F.when(missing_name.isNotNull(), F.last("gap", True).over(replica_window)),
        )
        .groupBy("file", "name", "replica", "keepers")
        .agg(
            F.expr(
                "max(struct(offset, length, url, digest, follows)) FILTER (WHERE holder = replica) AS own"
            ),
            *(F.min(column).alias(column) for column in ("gap", "offset", "url")),
        )
    )


def _build_audit_findings(aligned_records: DataFrame, num_replicas: int) -> DataFrame:
    def build_majority_sql(column: str) -> str:
        vote_count_sql = f"count({column}) OVER (PARTITION BY file, name, {column})"
        return f"2 * {vote_count_sql} > count({column}) OVER (PARTITION BY file, name)"

    can_vote_sql = f"damage IS NULL AND (array_contains(keepers, replica) OR 2 * size(keepers) < {num_replicas})"
    finding = """CASE WHEN damage IS NOT NULL THEN 'unreadable' WHEN agreed IS NULL THEN 'disputed'
                      WHEN agreed = 'absence' THEN if(own IS NULL, 'absent', 'extra') WHEN own IS NULL THEN 'missing'
                      WHEN vote != agreed THEN 'altered' WHEN in_place THEN 'intact' ELSE 'moved' END"""
    record_window = Window.partitionBy("file", "name")
    return (
        aligned_records.withColumns(
            {
                "name": F.coalesce("name", "damage.name"),
                "vote": F.expr(
                    f"if({can_vote_sql}, coalesce(hex(own.digest), 'absence'), NULL)"
                ),
                "place": F.expr("nvl2(own, coalesce(hex(own.follows), 'first'), NULL)"),
            }
        )
        .withColumns(
            {
                "prevails": F.expr(build_majority_sql("vote")),
                "in_place": F.expr(build_majority_sql("place")),
            }
        )
        .withColumn(
            "agreed",
            F.max(F.when(F.col("prevails"), F.col("vote"))).over(record_window),
        )
        .withColumn("finding", F.expr(finding))
        .withColumn(
            "is_sound", F.bool_and(F.col("finding") == "intact").over(record_window)
        )
        .filter("NOT is_sound")
        .selectExpr(
            "file",
            "coalesce(own.offset, damage.offset, offset) AS offset",
            "replica",
            "coalesce(own.length, damage.length) AS length",
            "coalesce(own.url, url) AS url",
            "finding",
        )
    )
