"""The rules of the game data as native column expressions."""
