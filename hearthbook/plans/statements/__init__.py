"""Jobs for accounts sourced from downloaded statement and income files rather than the feed."""
