"""Streaming jobs that incrementally update tables as scrapes and CSV files arrive.

Each job takes a streaming DataFrame and a ``TableStore`` and returns the started query. When
restarted on the same store, it resumes without losing or duplicating rows. Scrapes can arrive
arbitrarily late, so no job uses a watermark.
"""
