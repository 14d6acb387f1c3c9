"""Feature engineering, training and scoring for conversion prediction with Spark MLlib."""
