-- Picking up the snapshot files as they come gives what merging them all at once gives.
-- uses: merge_current
SELECT * FROM merge_current
