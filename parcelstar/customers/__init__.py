"""Customer analytics: RFM (recency, frequency, monetary) scores, segments, clusters, retention."""
