"""Sinks for batch APIs, synced tables, JSON Lines folders and custom loaders."""
