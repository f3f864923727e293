-- The 15 repositories with the most stars.
SELECT CAST(row_number() OVER (ORDER BY stargazers_count DESC, meta_full_name COLLATE "C" ASC) AS INTEGER) AS rank_by_stars,
       meta_full_name AS repo_full_name, stargazers_count
FROM current_state
ORDER BY stargazers_count DESC, meta_full_name COLLATE "C" ASC LIMIT 15
