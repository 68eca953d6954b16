"""Jobs that train Spark MLlib models on the tables."""
