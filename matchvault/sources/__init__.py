"""Readers for the input tables, their JSON and zip payloads, and the match service."""
