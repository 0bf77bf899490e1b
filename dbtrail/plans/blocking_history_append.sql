-- One row per blocking-history key (repeated rows are identical copies).
SELECT DISTINCT * FROM blocking_history
