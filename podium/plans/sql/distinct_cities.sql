SELECT DISTINCT City FROM athlete_events
