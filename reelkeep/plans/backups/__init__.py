"""Jobs that process the backup log and the backup run history."""
