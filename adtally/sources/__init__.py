"""Readers and writers of the event log, the dimensions and the fact tables."""
