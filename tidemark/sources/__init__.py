"""Readers for the feed tables and the landing area."""
