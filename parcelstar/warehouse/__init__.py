"""The star schema: staging views, three dimensions and a fact table of delivered orders."""
