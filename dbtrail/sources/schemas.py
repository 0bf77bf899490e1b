"""Declared schemas of the telemetry tables.

Every reader passes one of these DDL strings to ``spark.read.schema(...)``
so that no job infers types from the files, and a file with a drifted column
type fails loudly instead of silently changing a result.  They are plain
strings so the module imports without a running Spark session.
"""

from __future__ import annotations

SCHEMAS: dict[str, str] = {
    "processes": (
        "server string, snapshot_ts timestamp_ntz, session_id int, ecid int, request_id int, "
        "blocked int, database_id int, open_tran int, stmt_start int, stmt_end int, "
        "status string, cmd string, sql_handle string, host_name string, host_process string, "
        "login_name string, program_name string, wait_type string, wait_resource string, "
        "nt_domain string, nt_username string, net_address string, wait_time bigint, "
        "cpu bigint, physical_io bigint, memory_usage bigint, login_time timestamp_ntz, "
        "last_batch timestamp_ntz"
    ),
    "blocking_history": (
        "server string, snapshot_ts timestamp_ntz, session_id int, request_id int, "
        "transaction_id bigint, host_name string, session_status string, database_name string, "
        "blocker_session_id int, sql_statement string, wait_resources string, cpu_time bigint, "
        "reads bigint, writes bigint, wait_time bigint, wait_type string, "
        "start_time timestamp_ntz, program_name string, object_id int, thread_count int, "
        "login_name string, has_running_request boolean"
    ),
    "connection_history": (
        "server string, snapshot_ts timestamp_ntz, session_id int, request_id int, ecid int, "
        "database_name string, nt_domain string, nt_username string, login_name string, "
        "program_name string, host_name string, cmd string, net_address string, "
        "login_time timestamp_ntz"
    ),
    "wait_stats": (
        "server string, snapshot_ts timestamp_ntz, wait_type string, waiting_tasks_count bigint, "
        "wait_time_ms bigint, max_wait_time_ms bigint, signal_wait_time_ms bigint"
    ),
    "query_stats": (
        "server string, snapshot_ts timestamp_ntz, sql_handle string, plan_handle string, "
        "start_offset int, end_offset int, plan_generation_num bigint, execution_count bigint, "
        "total_worker_time bigint, total_elapsed_time bigint, last_elapsed_time bigint, "
        "total_logical_reads bigint, last_logical_reads bigint, total_logical_writes bigint, "
        "last_logical_writes bigint, creation_time timestamp_ntz, last_execution_time timestamp_ntz"
    ),
    "sql_text": (
        "server string, sql_handle string, database_id int, object_id int, encrypted boolean, "
        "text string, fetch_error string"
    ),
    "database_catalog": (
        "server string, database_id int, name string, source_database_id int, "
        "create_date timestamp_ntz, recovery_model string, state string"
    ),
    "backups": (
        "backup_set_id bigint, server string, database_name string, type string, "
        "recovery_model string, media_set_id bigint, backup_size bigint, first_lsn decimal(25,0), "
        "last_lsn decimal(25,0), database_backup_lsn decimal(25,0), start_time timestamp_ntz, "
        "finish_time timestamp_ntz, is_copy_only boolean"
    ),
    "media": (
        "server string, media_set_id bigint, family_sequence_number int, device string, "
        "device_type int"
    ),
    "jobs": (
        "server string, job_id string, name string, description string, enabled boolean, "
        "category_id int, owner_sid string, date_created timestamp_ntz"
    ),
    "job_history": (
        "server string, instance_id bigint, job_id string, step_id int, step_name string, "
        "run_status int, run_date int, run_time int, run_duration int, message string"
    ),
    "event_log": (
        "server string, file_name string, file_offset bigint, event_name string, event_data string"
    ),
    "tasks": (
        "server string, snapshot_ts timestamp_ntz, session_id int, request_id int, ecid int, "
        "task_state string, runnable_ms bigint, wait_type string, wait_resource string, "
        "wait_ms bigint, pending_io_count bigint, context_switches bigint, cpu_ms bigint, "
        "reads bigint, writes bigint, tempdb_pages bigint"
    ),
    "locks": (
        "server string, snapshot_ts timestamp_ntz, session_id int, request_id int, "
        "resource_type string, resource_subtype string, database_id int, "
        "resource_description string, entity_id bigint, request_mode string, "
        "request_status string, transaction_id bigint, begin_time timestamp_ntz, "
        "log_records bigint, log_bytes bigint"
    ),
    "objects": (
        "server string, database_id int, resource_type string, file_id int, resource_id bigint, "
        "object_id int, index_id int, schema_name string, object_name string, object_type string"
    ),
    "scheduler_monitor": (
        "server string, snapshot_ts timestamp_ntz, ms_ticks bigint, record_ticks bigint, record string"
    ),
}

# Tables sampled at a point in time; their rows carry the snapshot key.
SNAPSHOT_TABLES = ("processes", "blocking_history", "connection_history", "wait_stats", "query_stats")

SNAPSHOT_KEY = ["server", "snapshot_ts"]
