-- uses: project_columns
SELECT * FROM project_columns WHERE MP NOT IN ('', 'Did Not Dress', 'Did Not Play', 'Not With Team', 'Player Suspended')
