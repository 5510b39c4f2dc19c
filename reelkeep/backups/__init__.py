"""Backup run logs, backup manifests and table snapshots."""
