"""Models fitted to historical data: price rise prediction, flow clustering and anomaly detection."""
