"""Column-to-header mappings for the exports, in output order.

The report tool identifies tables by these headers, so they must stay exactly as they are, typos included.
"""

APPROVAL_METRICS = {
    "host_id": "Computer ID",
    "computer_name": "Computer Name",
    "connected": "Connected",
    "agent_version": "Agemt Version",
    "last_polled": "Last Polled",
    "initialized": "Initialized",
    "platform": "Platform",
    "policy": "Policy",
    "sync_percent": "%Sync",
    "config_status": "ConfigStatus",
    "global_approval": "#Global Approval",
    "global_td": "#Global TD",
    "global_rep": "#Global Rep",
    "global_other": "#Global Oth",
    "local_initialization": "#Local Approval: Initialization",
    "local_unvalidated": "#Local Approval: UnValidated",
    "local_policy": "#Local Approval: Policy",
    "local_rule": "#Local Approval: Rule",
    "unapproved": "#Unapproved",
    "total_files": "#Files",
    "unapproved_events": "#Unapprove Events",
    "whitelist_ratio": "%Whitelist",
    "global_ratio": "%Global",
}

RULE_APPROVALS = {
    "subtype": "Event",
    "rule_name": "Rule",
    "event_count": "Count",
    "day": "Day",
}

_EVENT_BASE_HEADERS = {
    "event_time": "TimeStamp",
    "day": "TimeDate",
    "computer_name": "ComputerName",
    "policy": "Policy",
    "user_name": "UserName",
    "subtype": "Subtype",
    "rule_name": "RuleName",
}

_EVENT_DETAIL_HEADERS = {
    "process_short": "ProcessShort",
    "process_full": "ProcessFull",
    "file_path": "FilePath",
    "file_name_short": "FileNameShort",
    "file_name_full": "FileNameFull",
    "file_prevalence": "FilePrevalence",
    "file_state": "FileState",
    "file_state_reason": "FileStateReason",
    "file_first_execution": "FileFirstExecution",
    "executed": "Executed",
    "local_state": "Local_State",
    "file_trust": "FileTrust",
    "file_flags": "FileFlags",
    "publisher": "Publisher",
    "publisher_state": "PublisherState",
    "publisher_trust": "PublisherTrust",
    "company": "Company",
    "product": "Product",
    "program_name": "ProgramName",
    "file_hash": "FileHash",
    "root_hash": "RootHash",
    "root_publisher": "RootPublisher",
    "root_publisher_state": "RootPublisherState",
    "root_publisher_trust": "RootPublisherTrust",
    "root_company": "RootCompany",
    "root_product": "RootProduct",
    "root_trust": "RootTrust",
    "root_file_flags": "RootFileFlags",
}

APPROVAL_EVENTS = {
    **_EVENT_BASE_HEADERS,
    **_EVENT_DETAIL_HEADERS,
    "command_line": "CommandLine",
}

BLOCK_ANALYSIS = {
    "day": "TimeStamp",
    "computer_name": "ComputerName",
    "policy": "Policy",
    "user_name": "UserName",
    "block_subtype": "BlockSubtype",
    "block_outcome": "BlockOutcome",
    "block_category": "BlockCategory",
    "block_process_full": "BlockProcessFull",
    "rule_name": "RuleName",
    "file_path": "FilePath",
    "file_name_short": "FileNameShort",
    "file_hash": "FileHash",
    "file_state": "FileState",
    "file_trust": "FileTrust",
    "file_flags": "FileFlags",
    "publisher": "Publisher",
    "publisher_state": "PublisherState",
    "publisher_trust": "PublisherTrust",
    "event_count": "EventCount",
}

UNAPPROVED_FILES = {
    **_EVENT_BASE_HEADERS,
    "discovered_by": "DiscoveredBy",
    **_EVENT_DETAIL_HEADERS,
    "param1": "Param1",
    "param2": "Param2",
    "param3": "Param3",
    "custom_rule_name": "CustomRuleName",
    "custom_rule_process": "CustomRuleProcess",
    "custom_rule_path": "CustomRulePath",
    "custom_rule_user": "CustomRuleUser",
    "custom_rule_policies": "CustomRulePolicies",
    "custom_rule_last_modified": "CustomRuleLastModified",
}

ERROR_CONTEXT = {
    "event_time": "TimeStamp",
    "day": "TimeDate",
    "computer_name": "ComputerName",
    "subtype": "Subtype",
    "param1": "Param1",
    "param2": "Param2",
    **_EVENT_DETAIL_HEADERS,
    "command_line": "CommandLine",
}

AGENT_SYNC = {"cohort": "Type", "sync_percent": "Agent Sync Percent"}

HOST_LOAD = {
    "non_deleted_hosts": "Total non-deleted host count",
    "hosts_included": "Count of Hosts Included",
    "avg_file_operations": "Average No. of File Operations (FO)/host",
    "avg_events": "Average No. of Events/host",
}

QUEUE_BACKLOG = {
    "agent_file_backlog": "FO Queue 1: Agent-Side backlog (overall - including disabled)",
    "agent_event_backlog": "EVENT (Queue) backlog (overall)",
    "server_file_backlog": "FO Queue 2: Server side backlog (size of Temp AB Table) (overall - including disabled)",
}

DAILY_THROUGHPUT = {
    "day": "Date",
    "fo_processed": "FO_Processed",
    "files_created": "ABs_Created",
    "instances_created": "AbInst_Created",
    "file_rules_created": "FRs_Created",
    "fo_hours": "FO_ProcessingTimeSpent(HR)",
    "fo_per_host": "FO_PerHost",
    "event_total": "E_Total",
    "event_hosts": "E_Hosts",
    "events_per_host": "E_PerHost",
    "task_hours": "ScheduleTasks_Total(HR)",
}

PERFORMANCE_HISTORY = {
    "file_rate_m": "File_Rate_M",
    "projected_file_rate_m": "Projected_File_Rate_M",
    "backlog_rate_m": "BackLog_Rate_M",
    "projected_backlog_rate_m": "Projected_BackLog_Rate_M",
    "ab_backlog_m": "AB_BackLog_M",
    "ab_rows_m": "AB_Rows_M",
    "sql_latency_ms": "SQL_Latency_Ms",
    "date_created": "date_created",
}

FILE_PURGE_FUNNEL = {"label": "Table: [antibodies]", "file_count": "Count"}

FILE_PURGE_LEDGER = {
    "day": "Date",
    "files_created": "Total_Count_of_ABs_By_Creation_Date",
    "past_cutoff": "0_prev_by_Zero_fill_Date",
    "purgeable": "0_prev_that_meet_criterion_by_Zero_fill_Date",
    "file_rules": "file_rules",
    "ab_groups": "ab_groups",
    "ab_instance_groups": "ab_instance_groups",
    "ab_instances_snapshots": "ab_instances_snapshots",
    "totals": "totals",
}

STALE_HOSTS = {"stale_hosts": "Count of hosts included in Deleted Tracked Hosts"}

ORPHAN_SPACE = {
    "table_name": "TableName",
    "rows_count": "RowsCount",
    "total_kb": "TotalSpaceKB",
    "used_kb": "UsedSpaceKB",
    "unused_kb": "UnusedSpaceKB",
    "orphaned_rows": "OrphanedRowsCount",
    "orphaned_share": "OrphanedPercent",
    "orphaned_kb": "OrphanedSpaceKB",
    "non_orphaned_kb": "NonOrphanedSpaceKB",
}
