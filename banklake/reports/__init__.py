"""Recurring analyst reports built on the lakehouse layers."""
