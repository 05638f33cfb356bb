"""clinicflow."""
