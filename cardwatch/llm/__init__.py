"""Training-data preparation on Spark: cleaning, deduplicating, scoring and mixing text corpora."""
