WITH $history_fit
SELECT row_id, prediction FROM fitted
