"""Readers and writers for the catalog service and for each layer of the lake."""
