"""Statistical models of players and teams: ratings, forecasts, playing styles and anomalies."""
