"""Typed readers for the landed tables and writers for the published marts."""
