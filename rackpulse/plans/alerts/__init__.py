"""Analyses of report alerts: episodes, fleet-wide summaries, threshold tuning and incidents."""
