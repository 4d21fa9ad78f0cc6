"""Archive multiplayer match logs and derive player, name and map statistics with Spark."""
