"""Structured Streaming jobs over message tables: running and sliding sales, seeded
running totals, exact and approximate daily visitors, word counts and a database sink."""
