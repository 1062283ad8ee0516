"""Jobs composed of operators: ingest, screening, upkeep and the daily cycle.

Each job returns a :class:`Outcome`: the next snapshot, written as a new
version, plus the side tables (quarantines, reports) the job produced.
"""
