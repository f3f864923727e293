-- Every landed file body as stored.
SELECT body AS json FROM snapshot_files
