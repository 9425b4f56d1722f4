"""Schemas of the six source tables, largest table first. Scraped values remain strings until a job cleans them."""

SCHEMAS = {
    "boxscore": """
        game_id BIGINT, teamName STRING, playerName STRING, MP STRING,
        FG STRING, FGA STRING, FG3 STRING, FG3A STRING, FT STRING, FTA STRING,
        TRB STRING, AST STRING, STL STRING, BLK STRING, TOV STRING, PF STRING, PTS STRING,
        scrapedAt TIMESTAMP_NTZ""",
    "play_data": """
        game_id BIGINT, playNo INT, period INT, clock STRING, teamName STRING, description STRING,
        loggedAt TIMESTAMP_NTZ""",
    "salaries": "playerName STRING, seasonStartYear INT, teamName STRING, salary STRING",
    "games": """
        game_id BIGINT, seasonStartYear INT, gameDate DATE, homeTeam STRING, awayTeam STRING,
        pointsHome INT, pointsAway INT, attendance INT, isRegular BOOLEAN, notes STRING,
        scrapedAt TIMESTAMP_NTZ""",
    "player_info": """
        playerName STRING, `From` STRING, `To` STRING, Pos STRING, Ht STRING, Wt STRING,
        birthDate STRING, Colleges STRING, scrapedAt TIMESTAMP_NTZ""",
    "coaches": "coachName STRING, teamName STRING, coachType STRING, startDate DATE, endDate DATE",
}

TABLES = tuple(SCHEMAS)
