"""Data mining: customer deduplication, market basket analysis and store similarity."""
