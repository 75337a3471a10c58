"""Models for forecasting, early warning, anomaly detection and workload clustering."""
