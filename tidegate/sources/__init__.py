"""Readers for tables, files, message logs, external stores and ordered replays."""
