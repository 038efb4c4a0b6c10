"""Session, conversion and user analytics over silver events.

A shared account or a faulty client's session ID can cause severe data skew. Raw events are therefore
never sorted or joined by user or session alone: they are pre-aggregated or bucketed by time.
"""
