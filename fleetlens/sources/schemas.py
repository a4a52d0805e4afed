"""Schemas of the thirteen telemetry exports.

Timestamps are UTC without a time zone, and a page is 8 KB. Except for ``record_id`` and
``line_id``, ids are unique only within a server or a database.
"""

SCHEMAS = {
    "server_inventory": """
        server_id bigint, server_name string, product_version string, time_zone string,
        cpu_count int, numa_nodes int, physical_memory_kb bigint,
        dbs array<struct<
            database_id bigint, database_name string, state_desc string, recovery_model string>>,
        settings array<struct<setting_name string, setting_value string>>,
        counters array<struct<
            object_name string, counter_name string, instance_name string, cntr_value bigint>>,
        ignorable_waits array<string>,
        backup_files array<string>,
        jobs array<struct<
            job_id string, job_name string, owner_name string, enabled boolean, description string,
            schedules array<struct<
                schedule_id bigint, freq_type int, freq_interval int, freq_subday_type int,
                freq_subday_interval int, freq_relative_interval int, freq_recurrence_factor int,
                active_start_date int, active_start_time int, active_end_time int>>>>,
        checks array<struct<
            check_id bigint, check_name string, base_object_type string, threshold_warning string,
            threshold_critical string, frequency_minutes int, enabled boolean,
            user_modified boolean,
            actions array<struct<
                action_id bigint, every_failure boolean, on_recovery boolean, repeat_minutes int,
                hourly_limit int, template_id bigint>>>>,
        mail_items array<struct<
            mailitem_id bigint, subject string, recipients string, sent_status string,
            last_mod_date timestamp_ntz>>
    """,
    "event_records": """
        record_id bigint, server_id bigint, collected_at timestamp_ntz, target_name string,
        record_name string, ms_ticks bigint, payload string
    """,
    "wait_samples": """
        server_id bigint, captured_at timestamp_ntz, wait_type string, waiting_tasks_count bigint,
        wait_time_ms bigint, signal_wait_time_ms bigint, max_wait_time_ms bigint
    """,
    "session_samples": """
        server_id bigint, captured_at timestamp_ntz, session_id bigint, login_name string,
        host_name string, database_id bigint, is_user_process boolean, set_options int,
        request_status string, blocking_session_id bigint, last_wait_type string,
        cpu_time_ms bigint, dop int, plan_handle string, start_offset int, end_offset int,
        tasks array<struct<
            exec_context_id bigint, scheduler_id bigint, task_state string, wait_type string,
            wait_duration_ms bigint, resource_description string, resource_address string>>,
        lock_requests array<struct<
            lock_owner_address string, resource_type string, database_id bigint, entity_id bigint,
            request_mode string>>,
        open_trans array<struct<
            transaction_id bigint, database_id bigint, begin_time timestamp_ntz,
            transaction_type int, transaction_state int, log_record_count bigint>>,
        node_profiles array<struct<
            node_id bigint, operator_name string, thread_id bigint, row_count bigint,
            estimate_row_count bigint>>
    """,
    "backup_sets": """
        server_id bigint, backup_set_id bigint, database_name string, backup_type string,
        backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz, backup_size bigint,
        compressed_backup_size bigint, is_copy_only boolean, has_backup_checksums boolean,
        is_damaged boolean, user_name string, key_algorithm string, encryptor_type string,
        media array<struct<family_number int, device_type int, physical_device_name string>>
    """,
    "file_polls": """
        server_id bigint, captured_at timestamp_ntz, database_id bigint, file_id bigint,
        database_name string, logical_name string, physical_name string, file_type string,
        filegroup_name string, size_pages bigint, used_pages bigint, sample_ms bigint,
        num_of_reads bigint, num_of_bytes_read bigint, io_stall_read_ms bigint,
        num_of_writes bigint, num_of_bytes_written bigint, io_stall_write_ms bigint
    """,
    "cached_plans": """
        server_id bigint, plan_handle string, database_id bigint, object_name string,
        objtype string, cacheobjtype string, usecounts bigint, size_in_bytes bigint,
        sql_text string, query_plan string,
        query_stats array<struct<
            start_offset int, end_offset int, query_hash bigint, query_plan_hash bigint,
            plan_version int, creation_time timestamp_ntz, execution_count bigint,
            total_worker_time bigint, total_elapsed_time bigint, total_clr_time bigint,
            total_logical_reads bigint, total_physical_reads bigint, total_logical_writes bigint>>
    """,
    "query_store_stats": """
        server_id bigint, database_id bigint, query_id bigint, plan_id bigint,
        interval_start timestamp_ntz, execution_type int, query_hash bigint,
        query_plan_hash bigint, object_name string, query_sql_text string,
        last_execution_time timestamp_ntz, count_executions bigint, avg_duration double,
        avg_cpu_time double, avg_logical_io_reads double,
        wait_stats array<struct<wait_category string, total_wait_ms bigint>>
    """,
    "job_history": """
        server_id bigint, instance_id bigint, job_id string, step_id bigint, step_name string,
        run_status int, run_date int, run_time int, run_duration int, message string
    """,
    "catalog_objects": """
        server_id bigint, database_id bigint, object_id bigint, schema_name string,
        object_name string, type_desc string, is_ms_shipped boolean, description string,
        routine_text string,
        column_defs array<struct<
            column_id bigint, column_name string, data_type string, description string>>,
        index_defs array<struct<
            index_id bigint, index_name string, index_type string, user_seeks bigint,
            user_scans bigint, user_lookups bigint, user_updates bigint,
            index_columns array<struct<
                index_column_id bigint, column_id bigint, is_included boolean>>>>,
        allocations array<struct<
            index_id bigint, partition_number int, hobt_id bigint, allocation_unit_id bigint,
            filegroup_name string, file_id bigint, first_page bigint, total_pages bigint,
            used_pages bigint, cached_pages bigint, row_count bigint, range_scan_count bigint,
            singleton_lookup_count bigint, leaf_insert_count bigint, leaf_update_count bigint,
            leaf_delete_count bigint, leaf_page_merge_count bigint, sample_kb bigint,
            row_sample_kb bigint, page_sample_kb bigint>>,
        stat_defs array<struct<
            stats_id bigint, stats_name string, column_id bigint, last_updated timestamp_ntz,
            row_count bigint, modification_counter bigint,
            histogram_steps array<struct<
                range_high_key string, range_rows double, equal_rows double>>>>,
        foreign_keys array<struct<
            fk_name string, column_id bigint, referenced_object_id bigint,
            referenced_column_id bigint>>,
        missing_indexes array<struct<
            index_handle bigint, equality_columns string, inequality_columns string,
            included_columns string, avg_total_user_cost double, avg_user_impact double,
            user_seeks bigint, user_scans bigint>>
    """,
    "security_principals": """
        server_id bigint, database_id bigint, principal_id bigint, principal_name string,
        principal_type string, sid string, authentication_type string, is_disabled boolean,
        is_policy_checked boolean, is_expiration_checked boolean, member_of array<bigint>,
        perms array<struct<
            class_desc string, major_id bigint, minor_id bigint, schema_name string,
            permission_name string, state_desc string>>
    """,
    "monitor_log": """
        line_id bigint, server_id bigint, logged_at timestamp_ntz, origin string, topic string,
        ref_no bigint, message string
    """,
    "backup_lsns": """
        server_id bigint, backup_set_id bigint, first_lsn bigint, last_lsn bigint,
        checkpoint_lsn bigint, differential_base_lsn bigint
    """,
}

# Deduplication keys for each feed. Delivery is at-least-once and unordered.
FEED_KEYS = {
    "event_records": ("record_id",),
    "wait_samples": ("server_id", "captured_at", "wait_type"),
    "session_samples": ("server_id", "captured_at", "session_id"),
    "backup_sets": ("server_id", "backup_set_id"),
    "backup_lsns": ("server_id", "backup_set_id"),
    "file_polls": ("server_id", "captured_at", "database_id", "file_id"),
    "job_history": ("server_id", "instance_id"),
    "monitor_log": ("line_id",),
}
