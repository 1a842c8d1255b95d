"""Half-hourly ride demand forecasts from raw booking logs, on Apache Spark."""
