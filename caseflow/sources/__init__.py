"""Readers and writers: typed tables, delimited files, snapshots, block stores."""
