"""Readers and writers: project tables, landing files, object store, JDBC, HTTP."""
