"""Reports on players, teams, plays and the teammate network."""
