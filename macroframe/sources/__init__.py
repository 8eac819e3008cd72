"""Readers and writers: input tables, landed and staged CSV, versioned folders and JDBC."""
