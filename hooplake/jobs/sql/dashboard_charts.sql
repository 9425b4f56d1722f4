-- uses: avg_points_per_game, three_point_accuracy, career_duration_distribution, age_breakdown
SELECT 'avg_points_per_game' AS chart, player AS label, games AS base, avg_points AS metric FROM avg_points_per_game
UNION ALL
SELECT 'three_point_accuracy', player, attempted, accuracy FROM three_point_accuracy
UNION ALL
SELECT 'career_duration_distribution', career_duration::VARCHAR, players, players FROM career_duration_distribution
UNION ALL
SELECT 'age_breakdown', age_from::VARCHAR, players, share FROM age_breakdown WHERE age_column = 'career_start_age'
