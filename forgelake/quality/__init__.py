"""Data quality tests for a built warehouse and monitors for its source feeds."""
