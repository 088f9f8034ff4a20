"""Inputs: table readers, the feed catalog, landed file contents and the manifest."""
