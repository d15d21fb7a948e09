"""What everything else stands on: the session, the file system and shared scratch space."""
