"""Data quality checks that validate the log and department directory against the reports' and mart's assumptions."""
