"""Column expressions for the AQI scale, health categories, UTC time and error metrics."""
