"""Ingestion of CSV drops into typed raw tables."""
