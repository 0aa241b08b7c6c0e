"""Anomaly detection on traffic windows using k-means models of normal traffic."""
