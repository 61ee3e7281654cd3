"""Readers of the stored crawl and of the landing area."""
