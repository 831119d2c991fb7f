"""Jobs that compose operators: the star model, R1 measures, loads, publishing and report jobs."""
