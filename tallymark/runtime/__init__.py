"""What jobs need from their surroundings: a session, its settings, file access and scratch space."""
