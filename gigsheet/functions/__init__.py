"""JVM-native column expressions for names, prices, dates, genres, coordinates and JSON."""
