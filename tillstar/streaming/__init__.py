"""Streaming jobs that incrementally update staging, the star schema, reports and quality tables.

No job uses a watermark, because late-arriving sales must always be counted. Each job can restart from its
checkpoint without losing or duplicating rows.
"""
