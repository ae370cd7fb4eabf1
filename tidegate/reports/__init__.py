"""Operational reports on usage, the audit log and policy settings."""
