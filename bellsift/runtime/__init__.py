"""What the jobs need from their surroundings: a session, shared scratch space and the size of their input."""
