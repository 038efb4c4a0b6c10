"""Session, conversion and user analytics."""
