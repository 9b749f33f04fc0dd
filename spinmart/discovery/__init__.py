"""Listening behaviour analysis: related songs, similar users and artist clusters."""
