"""Feature encoding and model fitting, scoring and comparison. Models are fitted with Spark MLlib."""
