"""The data model: lazy DataFrame plans that transform raw tables into typed box score lines, careers, plays and metrics."""
