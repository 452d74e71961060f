"""Clean, profile, reconcile and load film and weather data with Apache Spark."""
