"""Reports on deliveries, sellers and sales."""
