"""DataFrame operators: profiles, star model, summaries, reports and checks."""
