"""Schemas and primary keys of the snapshot tables.

An *antibody* is a distinct file and an *instance* is that file at one path on one host. Only key columns are
guaranteed to be non-null, and any foreign key may reference a deleted row.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and its primary key columns, if any."""

    schema: StructType
    key: tuple[str, ...] = ()


def _columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


PERFORMANCE_SAMPLE_SCHEMA = _columns(
    file_rate_m=DOUBLE,
    projected_file_rate_m=DOUBLE,
    backlog_rate_m=DOUBLE,
    projected_backlog_rate_m=DOUBLE,
    ab_backlog_m=DOUBLE,
    ab_rows_m=DOUBLE,
    sql_latency_ms=DOUBLE,
)

TABLES = {
    # The event log. event_time comes from the agent's clock; date_created is when the server received the event.
    "agent_events": TableSpec(
        _columns(
            event_id=LONG,
            event_time=TIME,
            date_created=TIME,
            host_id=LONG,
            subtype=INT,
            rule_id=LONG,
            rule_type=INT,
            antibody_id=LONG,
            pathname_id=LONG,
            filename_id=LONG,
            root_antibody_id=LONG,
            process_antibody_id=LONG,
            process_pathname_id=LONG,
            process_filename_id=LONG,
            username=TEXT,
            param1=TEXT,
            param2=TEXT,
            param3=TEXT,
        ),
        key=("event_id",),
    ),
    # The file inventory: which file is at which path on each host.
    "antibody_instances": TableSpec(
        _columns(
            host_id=LONG,
            antibody_id=LONG,
            pathname_id=LONG,
            filename_id=LONG,
            antibody_instance_group_id=LONG,
            local_state=INT,
            local_flags=LONG,
            date_created=TIME,
        )
    ),
    # The file catalog.
    "antibodies": TableSpec(
        _columns(
            antibody_id=LONG,
            file_hash=TEXT,
            publisher_id=LONG,
            company=TEXT,
            product_name=TEXT,
            flags=LONG,
            gen_flags=LONG,
            pathname_id=LONG,
            filename_id=LONG,
            creation_date=TIME,
            first_execution_date=TIME,
            date_zero_file_count=TIME,
            simple_state=TEXT,
            state_source=TEXT,
            trust_value=INT,
            threat=INT,
            trust=DOUBLE,
            usage_counter=LONG,
        ),
        key=("antibody_id",),
    ),
    # Instance groups: a host's initial scan, or a single installation on that host.
    "antibody_instance_groups": TableSpec(
        _columns(
            antibody_instance_group_id=LONG,
            host_id=LONG,
            antibody_id=LONG,
            group_type=INT,
            date_created=TIME,
            date_zero_file_count=TIME,
            pathname_id=LONG,
            filename_id=LONG,
        ),
        key=("antibody_instance_group_id",),
    ),
    # Lookup tables for directory paths and file names.
    "pathnames": TableSpec(
        _columns(pathname_id=LONG, pathname=TEXT, pathname_ci=TEXT),
        key=("pathname_id",),
    ),
    "filenames": TableSpec(
        _columns(filename_id=LONG, filename_ci=TEXT), key=("filename_id",)
    ),
    # Hosts, with their policy, agent state and performance metrics for the last day.
    "hostmain": TableSpec(
        _columns(
            host_id=LONG,
            hostname=TEXT,
            display_hostname=TEXT,
            policy_name=TEXT,
            date_tracking_disabled=TIME,
            platform_code=INT,
            platform_name=TEXT,
            deleted=INT,
            delete_date=TIME,
            upgrade_state=LONG,
            uninstall_date=TIME,
            refresh_flags=LONG,
            version_major=INT,
            version_minor=INT,
            version_point=INT,
            version_build=INT,
            version_debug=INT,
            connected=INT,
            last_poll_date=TIME,
            synch_flags=LONG,
            debug_flags=LONG,
            ab_cache_size=LONG,
            ab_queue_size=LONG,
            event_queue_size=LONG,
            defcon_code=INT,
            perf_last_poll=TIME,
            ab_queue_diff=LONG,
            total_ab_operations_diff=LONG,
            total_events_diff=LONG,
        ),
        key=("host_id",),
    ),
    # Union of the server's auxiliary tables. Their rows reference files, events, paths and file names.
    "holder_rows": TableSpec(
        _columns(
            source_table=TEXT,
            host_id=LONG,
            antibody_id=LONG,
            event_id=LONG,
            pathname_id=LONG,
            filename_id=LONG,
            other_pathname_id=LONG,
            other_filename_id=LONG,
            row_date=TIME,
        )
    ),
    # Runs of the server's scheduled tasks, and its daily performance samples.
    "task_executions": TableSpec(
        _columns(
            task_name=TEXT,
            execution_time=TIME,
            output_size=LONG,
            duration_ms=LONG,
            performance=PERFORMANCE_SAMPLE_SCHEMA,
        )
    ),
    # Master rules and their child rules (one level deep).
    "custom_rules": TableSpec(
        _columns(
            rule_id=LONG,
            master_rule_id=LONG,
            rule_name=TEXT,
            description=TEXT,
            rule_type=INT,
            platform_name=TEXT,
            policy_name=TEXT,
            enabled=INT,
            deleted=INT,
            hidden=INT,
            path_pattern=TEXT,
            procname=TEXT,
            user_names=TEXT,
            op_type=LONG,
            action_mask=LONG,
            negation_mask=LONG,
            exec_op_type=LONG,
            exec_action_mask=LONG,
            exec_negation_mask=LONG,
            priority_bucket=LONG,
            group_priority=LONG,
            priority=LONG,
            date_modified=TIME,
        ),
        key=("rule_id",),
    ),
    # Code-signing publishers.
    "publishers": TableSpec(
        _columns(
            publisher_id=LONG,
            publisher_name=TEXT,
            simple_state=TEXT,
            console_state=TEXT,
            trust_level=TEXT,
        ),
        key=("publisher_id",),
    ),
    # Server settings and code lookups.
    "server_lookups": TableSpec(
        _columns(kind=TEXT, code=TEXT, locale_id=INT, entry_text=TEXT),
        key=("kind", "code", "locale_id"),
    ),
}
