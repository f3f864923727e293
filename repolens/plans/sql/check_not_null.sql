-- Nulls in the required columns of the history and the current state.
SELECT 'history' AS model, c AS column_name, v AS violations FROM (
  SELECT count_if(meta_snapshot_month IS NULL) AS meta_snapshot_month, count_if(meta_entity IS NULL) AS meta_entity,
         count_if(meta_owner IS NULL) AS meta_owner, count_if(meta_repo IS NULL) AS meta_repo,
         count_if(meta_full_name IS NULL) AS meta_full_name, count_if(meta_fetched_at IS NULL) AS meta_fetched_at,
         count_if(id IS NULL) AS id, count_if(visibility IS NULL) AS visibility FROM history
) UNPIVOT (v FOR c IN (meta_snapshot_month, meta_entity, meta_owner, meta_repo, meta_full_name, meta_fetched_at, id, visibility))
UNION ALL
SELECT 'current_state', c, v FROM (
  SELECT count_if(meta_full_name IS NULL) AS meta_full_name, count_if(meta_owner IS NULL) AS meta_owner,
         count_if(meta_repo IS NULL) AS meta_repo, count_if(meta_fetched_at IS NULL) AS meta_fetched_at,
         count_if(meta_snapshot_month IS NULL) AS meta_snapshot_month, count_if(id IS NULL) AS id,
         count_if(visibility IS NULL) AS visibility FROM current_state
) UNPIVOT (v FOR c IN (meta_full_name, meta_owner, meta_repo, meta_fetched_at, meta_snapshot_month, id, visibility))
