"""Zip code centroids and place names, the delivery map and hub placement."""
