"""Data quality audits for malformed, duplicate, late or missing records at each pipeline stage."""
