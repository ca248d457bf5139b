"""DataFrame-to-DataFrame operators of the anomaly-scoring job."""
