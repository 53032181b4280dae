"""Spark jobs that track the activity of software repositories and warn of abandonment."""
