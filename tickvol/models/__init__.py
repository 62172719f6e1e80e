"""Linear and boosted-tree volatility models: fitting, tuning, persistence and scoring."""
