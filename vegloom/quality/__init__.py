"""Pre-export data quality checks for records that the report would hide, drop or merge."""
