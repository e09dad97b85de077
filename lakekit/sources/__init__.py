"""Readers and writers: the lake's tables, file formats, partitioned layouts and the warehouse."""
