"""Monthly transit-risk analytics on Spark: incidents per million trips by travel mode."""
