"""Readers and writers of every lake layer."""
