"""Readers and writers: message topic, layer tables, user export and zone map."""
