"""Readers and writers: input tables, drop versions, zones, listings,
the ledger and the month-partitioned cube warehouse."""
