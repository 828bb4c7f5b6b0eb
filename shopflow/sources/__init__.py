"""Readers and writers: event files and topic transports."""
