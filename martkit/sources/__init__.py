"""Readers and writers for declared tables, landing folders, databases, HTTP and the warehouse."""
