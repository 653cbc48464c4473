"""Restartable file streams for arriving sales files and monthly change files."""
