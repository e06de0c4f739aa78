SELECT ID, NOC, CAST(ID AS VARCHAR) || '_' || NOC AS ID_NOC FROM athlete_events
