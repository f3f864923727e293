-- One row per topic occurrence; 'no_topic' for repositories without topics.
SELECT meta_full_name, unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic,
       meta_fetched_at, archived, stargazers_count, forks_count, watchers_count
FROM current_state
