SELECT DISTINCT root, name, 'would_remove' AS action FROM listed WHERE is_candidate
