"""The sliding-window alert reports and their variants."""
