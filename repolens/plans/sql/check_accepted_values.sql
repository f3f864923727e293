-- Values outside the accepted sets (NULL passes).
SELECT 'history' AS model, 'meta_entity' AS column_name, count_if(meta_entity NOT IN ('repository')) AS violations FROM history
UNION ALL SELECT 'history', 'visibility', count_if(visibility NOT IN ('public', 'private', 'internal')) FROM history
UNION ALL SELECT 'history', 'private', count_if(CAST(private AS VARCHAR) NOT IN ('false', 'true')) FROM history
UNION ALL SELECT 'history', 'fork', count_if(CAST(fork AS VARCHAR) NOT IN ('false', 'true')) FROM history
UNION ALL SELECT 'current_state', 'visibility', count_if(visibility NOT IN ('public', 'private', 'internal')) FROM current_state
UNION ALL SELECT 'current_state', 'private', count_if(CAST(private AS VARCHAR) NOT IN ('false', 'true')) FROM current_state
UNION ALL SELECT 'current_state', 'fork', count_if(CAST(fork AS VARCHAR) NOT IN ('false', 'true')) FROM current_state
UNION ALL SELECT 'repo_latest', 'visibility', count_if(visibility NOT IN ('public', 'private', 'internal')) FROM current_state
UNION ALL SELECT 'repo_health', 'freshness_bucket', count_if(b NOT IN ('active', 'warm', 'stale', 'cold', 'unknown')) FROM (
    SELECT CASE WHEN pushed_at IS NULL THEN 'unknown'
                WHEN DATE '2027-01-15' - CAST(pushed_at AS DATE) <= 30 THEN 'active'
                WHEN DATE '2027-01-15' - CAST(pushed_at AS DATE) <= 90 THEN 'warm'
                WHEN DATE '2027-01-15' - CAST(pushed_at AS DATE) <= 180 THEN 'stale' ELSE 'cold' END AS b
    FROM current_state)
UNION ALL SELECT 'repo_top', 'is_archived', count_if(CAST(archived AS VARCHAR) NOT IN ('false', 'true')) FROM current_state
UNION ALL SELECT 'repo_top', 'is_fork', count_if(CAST(fork AS VARCHAR) NOT IN ('false', 'true')) FROM current_state
