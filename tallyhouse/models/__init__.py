"""Models trained on the shop's historical data. Feature engineering and training both run on Spark."""
