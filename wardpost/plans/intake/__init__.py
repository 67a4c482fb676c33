"""Ingest the source system's JSON documents into tasks, requests and financial rows."""
