"""Writes to the person table: requests to the write service and the replicated change log."""
