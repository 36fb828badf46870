"""Readers and writers: raw input tables, report exports, storage locations, JDBC."""
