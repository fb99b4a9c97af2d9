"""Readers and writers: the export, the feed, snapshots, published files, warehouse tables and HTTP sources."""
