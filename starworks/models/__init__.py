"""Models trained on the star schema. Training and inference run as Spark jobs over all rows."""
