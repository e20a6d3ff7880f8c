"""Structured Streaming jobs that keep the recommender's tables up to date between training runs.

Results do not depend on arrival order, batch sizes or restarts. Late data is never dropped, so there are no
watermarks and state does not expire; run these jobs with the RocksDB state store, as ``session.get_session`` does.
"""
