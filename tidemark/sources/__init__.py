"""Readers and writers: exported tables, raw CSV loads and the storage layers."""
