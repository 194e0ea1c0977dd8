"""Text-corpus preparation on Spark: filtering, de-duplication, tokenising, packing and scoring of documents."""
