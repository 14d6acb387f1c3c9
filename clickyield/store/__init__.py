"""Persistent session and hit tables, and the load jobs that populate them."""
