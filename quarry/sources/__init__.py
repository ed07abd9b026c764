"""Readers and writers: the raw input tables, folders of text files, table writes and keyed merges."""
