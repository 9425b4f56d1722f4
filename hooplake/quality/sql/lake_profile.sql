-- uses: lake_fields
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(field) AS null_count,
       count(DISTINCT field) AS distinct_count,
       CASE WHEN is_text THEN coalesce(sum(length(field)), 0)::BIGINT END AS total_chars
FROM lake_fields
GROUP BY table_name, column_name, is_text
