"""DuckDB statements of what some jobs return, for cross-engine checks.

Each statement runs over the raw tables registered as views under their own
names and states a job's result independently of the Spark plan. The SQL
lives beside the job it checks; this module only lists it by job name.
"""

from __future__ import annotations

from poolcast.plans import forms, results, schedule

ORACLE_SQL = {
    "feed_matches": schedule.FEED_MATCHES_SQL,
    "latest_feed_matches": schedule.LATEST_FEED_MATCHES_SQL,
    "duplicate_form_copies": forms.DUPLICATE_FORM_COPIES_SQL,
    "email_submissions": forms.EMAIL_SUBMISSIONS_SQL,
    "form_cells": forms.FORM_CELLS_SQL,
    "submissions_by_day": forms.SUBMISSIONS_BY_DAY_SQL,
    "late_payloads": results.LATE_PAYLOADS_SQL,
    "load_matches": schedule.LOAD_MATCHES_SQL,
    "match_load_history": schedule.MATCH_LOAD_HISTORY_SQL,
    "load_counts": schedule.LOAD_COUNTS_SQL,
    "unloaded_fixtures": schedule.UNLOADED_FIXTURES_SQL,
    "unregistered_columns": schedule.STORED_MATCHES_SQL + forms.UNREGISTERED_COLUMNS_SQL,
    "due_matches": schedule.STORED_MATCHES_SQL + results.DUE_MATCHES_SQL,
    "parse_result_payloads": results.PARSE_RESULT_PAYLOADS_SQL,
    "quarantine_payloads": results.QUARANTINE_PAYLOADS_SQL,
}
